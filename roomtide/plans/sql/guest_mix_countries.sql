WITH countries AS (
    SELECT hotel_id, country, count(*) AS n_bookings, coalesce(sum(revenue), 0) AS revenue
    FROM $aged_bookings
    WHERE days_back <= 365 AND is_canceled = 0 AND country IS NOT NULL
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY hotel_id ORDER BY round(revenue, 2) DESC, country)::INT AS rank_no
FROM countries
QUALIFY rank_no <= 10
