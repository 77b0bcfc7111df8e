SELECT hotel_id, coalesce(total_rows, 0) AS total_rows, total_missing_pct, drift_score,
       coalesce(grade, 'D') AS grade, coalesce(grade <> 'D', false) AS passed
FROM (SELECT hotel_id FROM hotels UNION SELECT hotel_id FROM bookings)
LEFT JOIN $booking_grades USING (hotel_id)
