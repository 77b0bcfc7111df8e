WITH everything AS (
    SELECT * FROM $cleaned_bookings UNION ALL BY NAME SELECT * FROM $request_defaults
), numbers AS (
    SELECT request_id, feature, x
    FROM everything UNPIVOT (x FOR feature IN (
        lead_time, total_stay, total_guests, is_repeated_guest, previous_cancellations,
        previous_bookings_not_canceled, booking_changes, days_in_waiting_list, required_car_parking_spaces,
        total_of_special_requests, adr))
), codes AS (
    SELECT request_id, name || '_' || code AS feature
    FROM everything UNPIVOT (code FOR name IN (
        hotel, arrival_date_month, meal, country, market_segment, distribution_channel, reserved_room_type,
        deposit_type, customer_type))
), scales AS (
    SELECT feature, avg(x) AS centre, stddev_pop(x) AS spread FROM numbers WHERE request_id IS NULL GROUP BY feature
)
SELECT request_id, feature, (x - centre) / if(spread = 0, 1, spread) AS encoded
FROM numbers JOIN scales USING (feature)
WHERE request_id IS NOT NULL
UNION ALL
SELECT request_id, feature, 1
FROM codes
WHERE request_id IS NOT NULL AND feature IN (SELECT feature FROM codes WHERE request_id IS NULL)
