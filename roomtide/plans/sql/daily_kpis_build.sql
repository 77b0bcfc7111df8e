WITH used AS (
    SELECT *, coalesce(adr, median(adr) OVER (PARTITION BY hotel_id)) AS filled_adr
    FROM bookings
    WHERE arrival_date BETWEEN DATE '2019-01-01' AND DATE '2024-12-31'
), booked AS (
    SELECT hotel_id, arrival_date AS ds, count(*) AS n, sum(is_canceled)::BIGINT AS cancelled,
           sum(revenue) AS revenue, avg((adr IS NULL)::INT) AS missing, avg(filled_adr) AS adr,
           avg(lead_time) AS lead_time, avg(total_stay) AS stay, avg(total_of_special_requests) AS requests
    FROM used
    GROUP BY ALL
), calendar AS (
    SELECT hotel_id, unnest(generate_series(min(ds), DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS ds
    FROM booked
    GROUP BY hotel_id
), filled AS (
    SELECT c.hotel_id, c.ds, coalesce(d.n, 0) AS total_bookings, coalesce(d.cancelled, 0) AS cancellations,
           coalesce(d.revenue, 0) AS revenue,
           (c.ds - a.ds) / nullif(b.ds - a.ds, 0) AS way,
           coalesce(a.adr + (b.adr - a.adr) * way, a.adr) AS avg_adr,
           coalesce(a.lead_time + (b.lead_time - a.lead_time) * way, a.lead_time) AS avg_lead_time,
           coalesce(a.stay + (b.stay - a.stay) * way, a.stay) AS avg_stay,
           coalesce(a.requests + (b.requests - a.requests) * way, a.requests) AS avg_special_req,
           coalesce(d.missing, 0) AS missing_rate
    FROM calendar c
    LEFT JOIN booked d ON d.hotel_id = c.hotel_id AND d.ds = c.ds
    ASOF LEFT JOIN booked a ON a.hotel_id = c.hotel_id AND c.ds >= a.ds
    ASOF LEFT JOIN booked b ON b.hotel_id = c.hotel_id AND c.ds <= b.ds
)
SELECT filled.* EXCLUDE (way), total_bookings - cancellations AS fulfilled_bookings,
       least(greatest(fulfilled_bookings / if(capacity > 0, capacity, 120), 0), 1) AS occupancy_rate,
       if(total_bookings = 0, 0, cancellations / total_bookings) AS cancellation_rate,
       avg_adr * occupancy_rate AS revpar, (isodow(ds) - 1)::INT AS day_of_week, month(ds)::INT AS month,
       year(ds)::INT AS year, (isodow(ds) > 5)::INT AS is_weekend
FROM filled
LEFT JOIN hotels USING (hotel_id)
