WITH weeks AS (
    SELECT hotel_id, avg(cancellation_rate) AS cancel, avg(occupancy_rate) AS occupancy
    FROM $recent_kpi_days
    WHERE age <= 7
    GROUP BY hotel_id
), shares AS (
    SELECT hotel_id, count(*) FILTER (distribution_channel = 'TA/TO') / count(*) AS ota_share
    FROM $aged_bookings
    WHERE days_back < 60
    GROUP BY hotel_id
), places AS (
    SELECT *, unnest([1, 2, 3]) AS action_no, [a FOR a IN [
        if(cancel - 1e-9 > 0.30, 'review_deposits', NULL), if(occupancy + 1e-9 < 0.55, 'flash_discount', NULL),
        if(occupancy - 1e-9 > 0.80, 'raise_rates', NULL), if(ota_share - 1e-9 > 0.55, 'book_direct', NULL)
    ] IF a IS NOT NULL] AS due
    FROM weeks
    JOIN shares USING (hotel_id)
)
SELECT hotel_id, action_no, coalesce(due[action_no], 'guest_experience') AS action, ota_share
FROM places
