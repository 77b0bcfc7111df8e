WITH sent AS (SELECT DISTINCT * EXCLUDE (received_at, adults, children, babies) FROM booking_requests)
SELECT request_id, hotel_id,
       coalesce(hotel, 'Resort Hotel') AS hotel,
       coalesce(lead_time, 30) AS lead_time,
       coalesce(arrival_date_month, 'July') AS arrival_date_month,
       coalesce(total_stay, 3) AS total_stay,
       coalesce(total_guests, 2) AS total_guests,
       coalesce(meal, 'BB') AS meal,
       coalesce(left(upper(country), 3), 'PRT') AS country,
       coalesce(market_segment, 'Online TA') AS market_segment,
       coalesce(distribution_channel, 'TA/TO') AS distribution_channel,
       coalesce(is_repeated_guest, 0) AS is_repeated_guest,
       coalesce(previous_cancellations, 0) AS previous_cancellations,
       coalesce(previous_bookings_not_canceled, 0) AS previous_bookings_not_canceled,
       coalesce(reserved_room_type, 'A') AS reserved_room_type,
       coalesce(booking_changes, 0) AS booking_changes,
       coalesce(deposit_type, 'No Deposit') AS deposit_type,
       coalesce(days_in_waiting_list, 0) AS days_in_waiting_list,
       coalesce(customer_type, 'Transient') AS customer_type,
       coalesce(required_car_parking_spaces, 0) AS required_car_parking_spaces,
       coalesce(total_of_special_requests, 1) AS total_of_special_requests,
       coalesce(adr, 120) AS adr,
       len([kind FOR kind IN json_type(to_json(sent), '$.*') IF kind = 'NULL'])::INT AS n_defaulted
FROM sent
