WITH dated AS (
    SELECT *, epoch_us(arrival_date + 2) AS closing, epoch_us(loaded_at) >= epoch_us(arrival_date + 2) AS late
    FROM bookings
    WHERE arrival_date IS NOT NULL
)
SELECT hotel_id, arrival_date AS ds, count(*) FILTER (NOT late) AS total_bookings,
       coalesce(sum(is_canceled) FILTER (NOT late), 0)::BIGINT AS cancellations,
       coalesce(sum(revenue) FILTER (NOT late), 0) AS revenue,
       count(*) FILTER (late) AS late_bookings, coalesce(sum(dated.revenue) FILTER (late), 0) AS late_revenue
FROM dated
WHERE closing <= (SELECT max(epoch_us(loaded_at)) FROM dated)
GROUP BY hotel_id, arrival_date
