WITH sizes AS (
    SELECT origin, priority, count(line_id) AS n_lines, count(line_id) > 1000 AS usable
    FROM (VALUES ('cache', 1), ('mirror', 2), ('hub', 3)) AS copies(origin, priority)
    LEFT JOIN booking_feed USING (origin)
    GROUP BY ALL
)
SELECT *, coalesce(priority = (SELECT min(priority) FROM sizes WHERE usable), false) AS chosen
FROM sizes
