-- Every export line with trimmed cells and the reason for rejecting it, if any.
WITH cells AS (
    SELECT line_id, hotel_id, origin,
           nullif(nullif(nullif(
               trim(COLUMNS(* EXCLUDE (line_id, hotel_id, origin, agent, company)), ' '), ''), 'NULL'), 'NA')
    FROM booking_feed
), listed AS (
    SELECT *,
           [is_canceled, lead_time, arrival_date_year, arrival_date_day_of_month, stays_in_weekend_nights,
            stays_in_week_nights, adults, babies, is_repeated_guest, previous_cancellations,
            previous_bookings_not_canceled, booking_changes, required_car_parking_spaces,
            total_of_special_requests] AS wholes,
           [children, days_in_waiting_list, adr] AS decimals,
           [hotel, arrival_date_month, reserved_room_type, deposit_type, customer_type] AS codes
    FROM cells
)
SELECT *, CASE
    WHEN hotel = 'hotel' THEN 'header'
    WHEN len([c FOR c IN wholes IF NOT regexp_full_match(c, '-?[0-9]{1,6}')]) > 0
      OR len([c FOR c IN decimals IF NOT regexp_full_match(c, '-?[0-9]{1,9}(\.[0-9]+)?')]) > 0 THEN 'bad_number'
    WHEN list_count(wholes || codes) < len(wholes || codes) THEN 'missing'
    WHEN TRY_CAST(is_canceled AS INT) NOT IN (0, 1) THEN 'bad_flag'
END AS reason
FROM listed
