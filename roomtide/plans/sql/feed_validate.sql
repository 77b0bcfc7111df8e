SELECT line_id, hotel_id, origin, reason IS NULL AS accepted, reason,
       if(reason IS NULL, TRY_CAST(lead_time AS INT), NULL) AS lead_time,
       if(reason IS NULL, TRY_CAST(adr AS DOUBLE), NULL) AS adr
FROM $feed_lines
