-- Each hotel's last week, and its occupancy forecast for up to 30 days as a list.
WITH weeks AS (
    SELECT hotel_id, map(list(kpi), list(current_value)) AS latest, map(list(kpi), list(previous_value)) AS earlier,
           map(list(kpi), list(direction)) AS trend
    FROM $period_trends
    GROUP BY hotel_id
), runs AS (
    SELECT hotel_id, list(struct_pack(ds, yhat, yhat_lower, yhat_upper) ORDER BY ds) AS days
    FROM $current_runs
    WHERE metric = 'occupancy'
    GROUP BY hotel_id
)
SELECT weeks.*, [d FOR d IN days IF d.ds > DATE '2025-01-01'] AS ahead,
       coalesce(if(len(ahead) > 0, ahead[1:30], days[greatest(len(days) - 29, 1):]), []) AS outlook
FROM weeks
LEFT JOIN runs USING (hotel_id)
