-- The days of each hotel's and metric's latest run that has forecast values.
SELECT DISTINCT hotel_id, metric, ds, yhat, yhat_lower, yhat_upper
FROM forecast_log
WHERE yhat IS NOT NULL
QUALIFY run_id = first_value(run_id) OVER (PARTITION BY hotel_id, metric ORDER BY issued_at DESC, run_id DESC)
