WITH errors AS (
    SELECT hotel_id, metric, if(count(*) > 1, first(mape ORDER BY issued_at, run_id), NULL) AS baseline_mape,
           last(mape ORDER BY issued_at, run_id) AS current_mape
    FROM $forecast_accuracy
    WHERE mape IS NOT NULL
    GROUP BY ALL
)
SELECT *, if(baseline_mape = 0, 0, current_mape / baseline_mape - 1) AS degradation,
       if(baseline_mape IS NULL, 'no_baseline', if(degradation > 0.20 + 1e-9, 'drift', 'ok')) AS status,
       bool_or(status = 'drift') OVER (PARTITION BY hotel_id) AS hotel_drift
FROM errors
