WITH earlier AS (
    SELECT hotel_id, arrival_date AS ds, count(*) AS n
    FROM bookings
    WHERE loaded_at < TIMESTAMPTZ '2024-12-01 00:00:00+00'
      AND arrival_date BETWEEN DATE '2019-01-01' AND DATE '2024-12-31'
    GROUP BY ALL
)
SELECT hotel_id, ds, total_bookings, cancellations, revenue, avg_adr, occupancy_rate, revpar,
       total_bookings - coalesce(n, 0) AS added_bookings, coalesce(ds < first_day, true) AS is_new
FROM $daily_kpis_build
LEFT JOIN earlier USING (hotel_id, ds)
LEFT JOIN (SELECT hotel_id, min(ds) AS first_day FROM earlier GROUP BY hotel_id) USING (hotel_id)
