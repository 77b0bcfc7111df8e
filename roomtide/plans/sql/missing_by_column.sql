SELECT hotel_id, column_name, count(*) AS n_rows, sum(is_missing)::BIGINT AS n_missing,
       100 * avg(is_missing) AS missing_pct
FROM $booking_gaps
GROUP BY ALL
