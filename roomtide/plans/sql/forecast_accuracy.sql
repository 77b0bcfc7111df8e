SELECT hotel_id, run_id, metric, max(issued_at) AS issued_at, count(miss) AS n_days, avg(miss) AS mape,
       1 - avg(miss) AS accuracy, count(miss) FILTER (y BETWEEN yhat_lower - 1e-9 AND yhat_upper + 1e-9) AS n_covered
FROM $forecast_errors
GROUP BY ALL
