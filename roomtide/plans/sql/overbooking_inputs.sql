WITH listed AS (
    SELECT request_id, t IS NULL AS is_absent, coalesce(t.n_bookings, 80) AS n, coalesce(t.cancel_prob, 0.28) AS p,
           coalesce(t.adr, 120) * coalesce(t.stay_nights, 2) AS worth
    FROM (SELECT request_id, unnest(tiers) AS t FROM overbooking_requests)
), summed AS (
    SELECT request_id, bool_or(is_absent OR n < 0 OR p < 0 OR p > 1) AS has_bad_tier, sum(n)::BIGINT AS n,
           sum(n * p) AS cancels, sum(n * worth) AS worth
    FROM listed
    GROUP BY request_id
)
SELECT request_id,
       tiers IS NOT NULL AND has_bad_tier IS NOT TRUE AND coalesce(capacity, 100) >= 1
           AND coalesce(max_walk_prob, 0.05) BETWEEN 0.01 AND 0.20 AS valid,
       coalesce(capacity, 100) AS capacity, coalesce(c_empty, 500) AS c_empty, coalesce(c_walk, 1500) AS c_walk,
       coalesce(max_walk_prob, 0.05) AS max_walk_prob,
       if(valid, coalesce(n, 0), NULL) AS total_bookings,
       if(valid, if(n > 0, cancels / n, 0.30), NULL) AS mean_cancel_prob,
       if(valid, if(n > 0, worth / n, 200), NULL) AS avg_revenue,
       total_bookings * mean_cancel_prob AS expected_cancels,
       sqrt(expected_cancels * (1 - mean_cancel_prob)) + 1e-9 AS sd_cancels
FROM overbooking_requests
LEFT JOIN summed USING (request_id)
