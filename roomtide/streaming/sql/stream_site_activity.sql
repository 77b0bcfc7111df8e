WITH timed AS $timed_events
SELECT ds, event_type, count(*) AS n_events, coalesce(sum(value), 0) AS total_value,
       0::BIGINT AS late_events, 0::DOUBLE AS late_value
FROM timed
WHERE ds + 3 <= (SELECT max(ds) FROM timed)
GROUP BY ds, event_type
