WITH judged AS (
    SELECT hotel_id, grade, passed, count(baseline_mape) AS n_baselines,
           coalesce(list(metric ORDER BY metric) FILTER (status = 'drift'), []) AS drifted_metrics
    FROM $hotel_quality_gate
    LEFT JOIN $drift_check USING (hotel_id)
    GROUP BY ALL
)
SELECT hotel_id, grade,
       if(NOT passed, 'blocked', if(n_baselines = 0 OR len(drifted_metrics) > 0, 'train', 'skip')) AS decision,
       CASE WHEN NOT passed THEN 'quality' WHEN n_baselines = 0 THEN 'no_baseline'
            WHEN len(drifted_metrics) > 0 THEN 'drift' ELSE 'no_drift' END AS reason,
       if(passed, 'train', 'blocked') AS forced_decision, drifted_metrics
FROM judged
