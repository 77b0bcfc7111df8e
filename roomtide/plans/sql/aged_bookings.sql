-- Bookings with the days from their arrival to their hotel's latest one.
SELECT *, max(arrival_date) OVER (PARTITION BY hotel_id) - arrival_date AS days_back
FROM bookings
