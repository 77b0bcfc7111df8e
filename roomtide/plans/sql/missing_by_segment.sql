WITH cells AS (
    SELECT market_segment, deposit_type,
           unnest(['children', 'country', 'meal', 'adr', 'days_in_waiting_list']) AS column_name,
           unnest([children IS NULL, country IS NULL, meal IS NULL, adr IS NULL, days_in_waiting_list IS NULL])::INT
               AS is_missing
    FROM bookings
), segmented AS (
    SELECT unnest(['market_segment', 'deposit_type']) AS dimension, unnest([market_segment, deposit_type]) AS segment,
           column_name, is_missing, avg(is_missing) OVER (PARTITION BY column_name) AS overall
    FROM cells
)
SELECT dimension, segment, column_name, count(*) AS n_rows, sum(is_missing)::BIGINT AS n_missing,
       avg(is_missing) AS missing_share, max(overall) AS overall_share
FROM segmented
WHERE segment IS NOT NULL
GROUP BY ALL
