-- The grade of each hotel's bookings, and under a null hotel_id that of all bookings.
WITH gaps AS (
    SELECT hotel_id, count(*) // 32 AS total_rows, 100 * sum(is_missing) / count(*) AS total_missing_pct
    FROM $booking_gaps
    GROUP BY ROLLUP (hotel_id)
), years AS (
    SELECT hotel_id, year(arrival_date) AS arrival_year, avg(is_canceled) AS rate
    FROM bookings
    WHERE arrival_date IS NOT NULL
    GROUP BY arrival_year, ROLLUP (hotel_id)
), drift AS (
    SELECT hotel_id AS drifting_hotel,
           round(abs(last(rate ORDER BY arrival_year) - first(rate ORDER BY arrival_year)) + 1e-13, 4) AS drift_score
    FROM years
    GROUP BY hotel_id
)
SELECT gaps.*, drift_score, CASE
    WHEN total_missing_pct < 3 AND drift_score < 0.05 THEN 'A'
    WHEN total_missing_pct < 8 AND drift_score < 0.10 THEN 'B'
    WHEN total_missing_pct < 15 AND drift_score < 0.20 THEN 'C'
    ELSE 'D'
END AS grade
FROM gaps
LEFT JOIN drift ON hotel_id IS NOT DISTINCT FROM drifting_hotel
