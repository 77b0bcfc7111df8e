WITH years AS (
    SELECT hotel_id, arrival_date_year, count(*) AS n_bookings, avg(is_canceled) AS cancel_rate
    FROM bookings
    WHERE arrival_date_year IS NOT NULL
    GROUP BY ALL
)
SELECT y.*, abs(a.cancel_rate - b.cancel_rate) AS drift_score
FROM years y
LEFT JOIN years a ON a.hotel_id = y.hotel_id AND a.arrival_date_year = 2019
LEFT JOIN years b ON b.hotel_id = y.hotel_id AND b.arrival_date_year = 2023
