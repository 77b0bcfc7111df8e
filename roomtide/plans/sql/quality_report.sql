SELECT *
FROM (SELECT * EXCLUDE (hotel_id) FROM $booking_grades WHERE hotel_id IS NULL)
POSITIONAL JOIN (
    SELECT count(*) FILTER (lead_time > 600) AS lead_time_extreme, count(*) FILTER (adr > 1000) AS adr_extreme,
           count(*) FILTER (total_stay > 30) AS stay_extreme,
           avg((source IS NOT DISTINCT FROM 'real')::INT) AS real_share,
           avg((source IS DISTINCT FROM 'real')::INT) AS synthetic_share,
           min(arrival_date) AS date_min, max(arrival_date) AS date_max, avg(is_canceled) AS cancellation_rate,
           avg(adr) AS avg_adr, avg(lead_time) AS avg_lead_time, count(DISTINCT country) AS n_countries,
           count(DISTINCT market_segment) AS n_segments
    FROM bookings
)
