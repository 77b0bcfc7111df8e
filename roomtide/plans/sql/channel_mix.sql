WITH channels AS (
    SELECT hotel_id, distribution_channel AS channel, count(*) FILTER (is_canceled = 0) AS n_bookings,
           coalesce(sum(revenue) FILTER (is_canceled = 0), 0) AS gross_revenue,
           avg(adr) FILTER (is_canceled = 0) AS avg_adr, avg(is_canceled) AS cancellation_rate
    FROM $aged_bookings
    WHERE days_back <= 180 AND distribution_channel IS NOT NULL
    GROUP BY ALL
), terms(channel, name, rate) AS (
    VALUES ('TA/TO', 'Online Travel Agency (OTA)', 0.18), ('Direct', 'Direct (website / phone)', 0),
           ('Corporate', 'Corporate accounts', 0.05), ('GDS', 'Travel agent (GDS)', 0.10), ('Undefined', 'Other', 0.12)
)
SELECT hotel_id, channel, coalesce(name, channel) AS label, n_bookings, gross_revenue,
       coalesce(rate, 0.12)::DOUBLE AS commission_rate, gross_revenue * commission_rate AS commission_cost,
       gross_revenue - commission_cost AS net_revenue, avg_adr, cancellation_rate,
       row_number() OVER (PARTITION BY hotel_id ORDER BY round(net_revenue, 2) DESC, channel)::INT AS rank_no
FROM channels
LEFT JOIN terms USING (channel)
WHERE n_bookings > 0
