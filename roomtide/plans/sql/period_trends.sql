WITH days AS (
    SELECT hotel_id, age, unnest(['occupancy', 'adr', 'revpar', 'cancel_rate']) AS kpi,
           unnest([occupancy_rate, avg_adr, revpar, cancellation_rate]) AS x
    FROM $recent_kpi_days
    WHERE age <= 14
), periods AS (
    SELECT hotel_id, kpi, avg(x) FILTER (age <= 7) AS current_value,
           if(max(age) < 14, current_value, avg(x) FILTER (age > 7)) AS previous_value
    FROM days
    GROUP BY hotel_id, kpi
)
SELECT *, if(abs(previous_value) > 1e-9, 100 * (current_value - previous_value) / abs(previous_value), 0) AS delta_pct,
       if(delta_pct > 2 + 1e-9, 'up', if(delta_pct < -2 - 1e-9, 'down', 'flat')) AS direction
FROM periods
