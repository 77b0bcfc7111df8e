WITH blend AS (
    SELECT booking_id AS old_booking_id, NULL::BIGINT AS line_id, hotel_id, arrival_date, is_canceled, adr,
           total_stay, revenue, coalesce(source, 'synthetic') AS source
    FROM bookings
    WHERE source IS DISTINCT FROM 'real'
    UNION ALL
    SELECT NULL, line_id, hotel_id, arrival_date, is_canceled, adr, total_stay, revenue, source
    FROM $load_feed_separate
), judged AS (
    SELECT *, adr <= 0 OR adr > 5000 AS broken,
           (SELECT median(adr) FROM blend WHERE adr > 0 AND adr < 1000) AS typical
    FROM blend
)
SELECT row_number() OVER (ORDER BY arrival_date NULLS LAST, line_id NULLS FIRST, old_booking_id) AS booking_id,
       old_booking_id, line_id, hotel_id, arrival_date, is_canceled, if(broken, typical, adr) AS adr, total_stay,
       if(broken, if(is_canceled = 1, 0, typical * total_stay), revenue) AS revenue, source
FROM judged
WHERE (SELECT bool_or(chosen) FROM $feed_source_select)
