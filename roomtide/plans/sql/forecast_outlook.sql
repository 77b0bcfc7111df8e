WITH past AS (
    SELECT *, row_number() OVER (PARTITION BY hotel_id, metric ORDER BY ds DESC) AS age FROM $positive_actuals
), ahead AS (
    SELECT f.*, row_number() OVER (PARTITION BY f.hotel_id, f.metric ORDER BY f.ds) AS day_no
    FROM $current_runs f
    JOIN past p ON p.hotel_id = f.hotel_id AND p.metric = f.metric AND p.age = 1 AND f.ds > p.ds
)
SELECT hotel_id, metric, ds, 'forecast' AS kind, yhat AS amount, yhat_lower, yhat_upper,
       avg(yhat) FILTER (day_no <= 30) OVER (PARTITION BY hotel_id, metric) AS avg_next_30,
       avg(yhat) OVER (PARTITION BY hotel_id, metric) AS avg_next_90
FROM ahead
WHERE day_no <= 90
UNION ALL
SELECT hotel_id, metric, ds, 'actual', y, NULL, NULL, NULL, NULL FROM past WHERE age <= 30
