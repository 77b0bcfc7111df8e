-- The rank-sum form of the area, with tied scores sharing their mean rank.
WITH ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
    FROM $scored_cases
    WINDOW by_score AS (PARTITION BY model_version, hotel_id ORDER BY cancel_prob)
)
SELECT model_version, hotel_id, count(*) FILTER (positive) AS n_positive, count(*) FILTER (NOT positive) AS n_negative,
       (sum(mean_rank) FILTER (positive) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0)
           AS auc
FROM ranked
GROUP BY model_version, hotel_id
