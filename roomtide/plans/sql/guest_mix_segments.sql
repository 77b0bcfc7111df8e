WITH used AS (
    SELECT * FROM $aged_bookings WHERE days_back <= 365 AND is_canceled = 0
), segments AS (
    SELECT hotel_id, market_segment, count(*) AS n_bookings, coalesce(sum(revenue), 0) AS revenue, avg(adr) AS avg_adr
    FROM used
    WHERE market_segment IS NOT NULL
    GROUP BY ALL
)
SELECT segments.*,
       row_number() OVER (PARTITION BY hotel_id ORDER BY round(revenue, 2) DESC, market_segment)::INT AS rank_no,
       repeat_share
FROM segments
JOIN (SELECT hotel_id, avg(is_repeated_guest) AS repeat_share FROM used GROUP BY hotel_id) USING (hotel_id)
