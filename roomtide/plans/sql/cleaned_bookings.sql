-- The bookings that models learn from, with all their attributes.
WITH filled AS (
    SELECT * REPLACE (
        coalesce(children, (SELECT median(children) FROM bookings), 0) AS children,
        coalesce(adr, (SELECT median(adr) FROM bookings)) AS adr,
        coalesce(country, (SELECT country FROM bookings GROUP BY 1 ORDER BY count(country) DESC, 1 LIMIT 1)) AS country,
        coalesce(days_in_waiting_list, 0) AS days_in_waiting_list,
        coalesce(meal, 'Undefined') AS meal)
    FROM bookings
), possible AS (
    SELECT * REPLACE (
        stays_in_weekend_nights + stays_in_week_nights AS total_stay, adults + children + babies AS total_guests)
    FROM filled
    WHERE adr BETWEEN 0 AND 2000 AND lead_time BETWEEN 0 AND 700 AND adults + children + babies > 0
), trimmed AS (
    SELECT * FROM possible
    WHERE adr >= (SELECT quantile_cont(adr, 0.05) FROM possible)
      AND adr <= (SELECT quantile_cont(adr, 0.95) FROM possible)
)
SELECT * FROM trimmed
WHERE days_in_waiting_list >= (SELECT quantile_cont(days_in_waiting_list, 0.05) FROM trimmed)
  AND days_in_waiting_list <= (SELECT quantile_cont(days_in_waiting_list, 0.95) FROM trimmed)
