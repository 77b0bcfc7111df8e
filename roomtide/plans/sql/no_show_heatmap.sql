WITH recent AS (
    SELECT hotel_id, dayname(arrival_date) AS day_name, monthname(arrival_date) AS month_name, is_canceled
    FROM $aged_bookings
    WHERE days_back <= 365
), grid AS (
    SELECT DISTINCT hotel_id, overall_rate, dayname(ds) AS day_name, monthname(ds) AS month_name
    FROM (SELECT hotel_id, avg(is_canceled) AS overall_rate, DATE '2024-01-01' + unnest(range(366))::INT AS ds
          FROM recent GROUP BY hotel_id)
)
SELECT hotel_id, day_name, month_name, count(is_canceled) AS n_bookings,
       coalesce(avg(is_canceled), 0) AS cancel_rate, overall_rate
FROM grid
LEFT JOIN recent USING (hotel_id, day_name, month_name)
GROUP BY ALL
