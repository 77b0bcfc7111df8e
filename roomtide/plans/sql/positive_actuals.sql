-- One row per hotel, forecast metric and day with a positive value.
SELECT *
FROM (SELECT hotel_id, unnest(['occupancy', 'adr', 'revenue']) AS metric, ds,
             unnest([occupancy_rate, avg_adr, revenue]) AS y
      FROM $daily_kpis_build)
WHERE y > 0
