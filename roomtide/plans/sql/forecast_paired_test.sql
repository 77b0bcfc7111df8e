WITH runs AS (
    SELECT hotel_id, metric, list(run_id ORDER BY issued_at DESC, run_id DESC) AS ids
    FROM $forecast_accuracy
    GROUP BY ALL
    HAVING count(*) >= 2
), errors AS (
    SELECT * FROM $forecast_errors
), pairs AS (
    SELECT r.hotel_id, r.metric, ids[1] AS latest_run_id, ids[2] AS previous_run_id,
           count(b.miss - a.miss) AS n_pairs, avg(b.miss - a.miss) AS mean_difference,
           stddev_samp(b.miss - a.miss) AS deviation
    FROM runs r
    JOIN errors a ON a.hotel_id = r.hotel_id AND a.metric = r.metric AND a.run_id = ids[1]
    LEFT JOIN errors b ON b.hotel_id = r.hotel_id AND b.metric = r.metric AND b.run_id = ids[2] AND b.ds = a.ds
    GROUP BY ALL
), tested AS (
    SELECT * EXCLUDE (deviation), nullif(greatest(n_pairs - 1, 0), 0) AS degrees,
           if(deviation >= 1e-12, mean_difference / deviation * sqrt(n_pairs), NULL) AS t_statistic,
           atan(abs(t_statistic) / sqrt(degrees)) / 2000 AS step
    FROM pairs
)
-- Simpson's rule over the t density, which becomes a power of the cosine when t = sqrt(degrees) * tan(angle).
SELECT * EXCLUDE (degrees, step),
       abs(round(1 - 2 * exp(lgamma((degrees + 1) / 2) - lgamma(degrees / 2)) / sqrt(pi()) * step / 3 * list_sum(
           [if(i IN (0, 2000), 1, 2 + 2 * (i % 2)) * pow(cos(i * step), degrees - 1) FOR i IN range(2001)]), 6))
           AS p_value,
       coalesce(p_value < 0.05, false) AS significant
FROM tested
