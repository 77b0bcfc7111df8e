WITH rules AS (
    SELECT hotel_id, revenue, stays_in_weekend_nights + stays_in_week_nights AS nights,
           if(is_canceled = 1, 0, adr * nights) AS plain,
           if(is_canceled = 1, 0, coalesce(adr, (SELECT median(adr) FROM bookings)) * greatest(nights, 1)) AS minimum
    FROM bookings
)
SELECT hotel_id, count(*) AS n_bookings, coalesce(sum(revenue), 0) AS billed_revenue,
       coalesce(sum(plain), 0) AS plain_revenue, coalesce(sum(minimum), 0) AS minimum_revenue,
       count(*) FILTER (abs(plain - minimum) > 0.011) AS rules_differ,
       count(revenue) - count(*) FILTER (abs(revenue - plain) <= 0.011 OR abs(revenue - minimum) <= 0.011)
           AS unexplained
FROM rules
GROUP BY hotel_id
