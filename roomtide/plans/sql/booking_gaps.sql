-- One row per booking and graded column that says whether the cell is null.
UNPIVOT (SELECT hotel_id, (COLUMNS(* EXCLUDE (hotel_id, loaded_at)) IS NULL)::INT FROM bookings)
ON COLUMNS(* EXCLUDE (hotel_id)) INTO NAME column_name VALUE is_missing
