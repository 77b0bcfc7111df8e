SELECT DISTINCT event_id, epoch_us(ts) AS micros, make_timestamp(epoch_us(ts))::DATE AS ds, user_id,
       coalesce(event_type, 'unknown') AS event_type, value
FROM events
WHERE ts IS NOT NULL
