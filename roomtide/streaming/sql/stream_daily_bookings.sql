SELECT hotel_id, arrival_date AS ds, count(*) AS total_bookings, sum(is_canceled)::BIGINT AS cancellations,
       avg(is_canceled) AS cancellation_rate, coalesce(sum(revenue), 0) AS revenue, avg(adr) AS avg_adr,
       count(*) FILTER (epoch_us(loaded_at) >= epoch_us(arrival_date + 2)) AS late_bookings
FROM bookings
WHERE arrival_date IS NOT NULL
GROUP BY ALL
