SELECT hotel_id, origin, coalesce(reason, 'accepted') AS outcome, count(*) AS n_lines,
       min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM $feed_lines
GROUP BY ALL
