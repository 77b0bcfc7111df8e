SELECT row_number() OVER (ORDER BY line_id) AS booking_id,
       line_id, hotel_id, arrival_date, is_canceled, adr, total_stay, revenue, source
FROM $load_feed_separate
