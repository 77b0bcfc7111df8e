WITH best AS (
    SELECT model_version, threshold_pct, tp, fp, fn, tn, (tp + tn) / (tp + fp + fn + tn) AS accuracy
    FROM $threshold_sweep
    WHERE is_best
), classes AS (
    SELECT model_version, row_name, if(hits = 0, 0, hits / said) AS p, if(hits = 0, 0, hits / support) AS r,
           if(hits = 0, 0, 2 * p * r / (p + r)) AS f, support
    FROM (SELECT model_version, unnest(['canceled', 'not_canceled']) AS row_name, unnest([tp, tn]) AS hits,
                 unnest([tp + fp, tn + fn]) AS said, unnest([tp + fn, tn + fp]) AS support
          FROM best)
), lines AS (
    SELECT * FROM classes
    UNION ALL
    SELECT model_version, 'macro', avg(p), avg(r), avg(f), sum(support) FROM classes GROUP BY model_version
    UNION ALL
    SELECT model_version, 'weighted', weighted_avg(p, support), weighted_avg(r, support), weighted_avg(f, support),
           sum(support)
    FROM classes GROUP BY model_version
)
SELECT model_version, row_name, threshold_pct, tp, fp, fn, tn, accuracy, p AS precision_score, r AS recall_score,
       f AS f1, support::BIGINT AS support
FROM best
JOIN lines USING (model_version)
