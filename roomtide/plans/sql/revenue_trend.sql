SELECT hotel_id, ds, revenue, avg(revenue) OVER week AS revenue_smooth,
       occupancy_rate, avg(occupancy_rate) OVER week AS occupancy_smooth
FROM (SELECT * FROM $daily_kpis_build QUALIFY ds >= max(ds) OVER (PARTITION BY hotel_id) - 180)
WINDOW week AS (PARTITION BY hotel_id ORDER BY ds ROWS 6 PRECEDING)
