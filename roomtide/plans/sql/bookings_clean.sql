SELECT booking_id, hotel_id, is_canceled, lead_time, children, country, meal, adr, days_in_waiting_list, total_stay,
       total_guests
FROM $cleaned_bookings
