SELECT booking_id, hotel_id, arrival_date, is_canceled, lead_time, children, country, distribution_channel, adr,
       revenue, source, loaded_at
FROM bookings
