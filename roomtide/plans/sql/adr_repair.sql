WITH judged AS (
    SELECT *, coalesce(adr <= 0 OR adr > 5000, false) AS repaired,
           (SELECT median(adr) FROM bookings WHERE adr > 0 AND adr < 1000) AS typical
    FROM bookings
)
SELECT booking_id, hotel_id, if(repaired, typical, adr) AS adr,
       if(repaired, if(is_canceled = 1, 0, typical * total_stay), revenue) AS revenue, repaired
FROM judged
