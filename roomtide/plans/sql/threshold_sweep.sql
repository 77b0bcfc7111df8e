WITH tried AS (
    SELECT *, cancel_prob >= threshold_pct / 100 - 1e-9 AS flagged
    FROM (SELECT *, unnest(range(10, 91))::INT AS threshold_pct FROM $scored_cases)
), counted AS (
    SELECT model_version, threshold_pct,
           count(*) FILTER (flagged AND positive) AS tp, count(*) FILTER (flagged AND NOT positive) AS fp,
           count(*) FILTER (NOT flagged AND positive) AS fn, count(*) FILTER (NOT flagged AND NOT positive) AS tn,
           if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1
    FROM tried
    GROUP BY model_version, threshold_pct
)
SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY f1 DESC, threshold_pct) = 1 AS is_best
FROM counted
