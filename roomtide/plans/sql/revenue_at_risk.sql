WITH stays AS (
    SELECT booking_id, date_trunc('week', arrival_date)::DATE AS week_start, is_canceled = 1 AS lost,
           if(adr > 0 AND adr <= 5000, adr * total_stay, 0) AS worth
    FROM bookings
    WHERE arrival_date IS NOT NULL
)
SELECT hotel_id, week_start, risk_level, count(*) AS n_bookings, sum(worth) AS booked_value,
       sum(cancel_prob) AS expected_cancels, sum(worth * cancel_prob) AS expected_loss,
       count(*) FILTER (lost) AS actual_cancels, sum(if(lost, worth, 0)) AS actual_loss
FROM $risk_bands
JOIN stays USING (booking_id)
GROUP BY ALL
