WITH marked AS (
    SELECT *, coalesce(micros - lag(micros) OVER (PARTITION BY user_id, ds ORDER BY micros) > 1800000000, true) AS opens
    FROM $timed_events
    WHERE user_id IS NOT NULL
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY user_id, ds ORDER BY micros) AS visit_no FROM marked
)
SELECT user_id, ds, timezone('UTC', make_timestamp(min(micros))) AS started_at,
       timezone('UTC', make_timestamp(max(micros))) AS ended_at, count(*) AS n_events,
       first(event_type ORDER BY micros, event_id, event_type) AS first_type,
       last(event_type ORDER BY micros, event_id, event_type) AS last_type,
       count(*) FILTER (event_type = 'purchase') AS n_purchases,
       coalesce(sum(value) FILTER (event_type = 'purchase'), 0) AS purchase_value
FROM numbered
GROUP BY user_id, ds, visit_no
HAVING max(micros) + 1800000000 <= (SELECT max(micros) // 1000 * 1000 - 2 * 86400000000 FROM marked)
