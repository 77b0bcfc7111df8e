WITH measured AS (
    SELECT hotel_id, unnest(['adr', 'lead_time', 'days_in_waiting_list']) AS measure,
           unnest([adr, lead_time::DOUBLE, days_in_waiting_list]) AS x
    FROM bookings
), quartiles AS (
    SELECT hotel_id, measure, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
    FROM measured
    GROUP BY ALL
)
SELECT hotel_id, measure, count(x) AS n_values, q1, q3,
       count(*) FILTER (greatest(q1 - x, x - q3) > 3 * (q3 - q1) + 1e-9) AS n_outliers
FROM measured
JOIN quartiles USING (hotel_id, measure)
GROUP BY ALL
