WITH lists AS (
    SELECT review_id, task,
           if(json_type(body, '$[0]') = 'ARRAY', json_extract(body, '$[0][*]'), json_extract(body, '$[*]')) AS items
    FROM $hosted_bodies
), entries AS (
    SELECT review_id, task, place, lower(item ->> 'label') AS said,
           if(json_type(item, '$.score') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), TRY_CAST(item ->> 'score' AS DOUBLE), 0)
               AS score
    FROM (SELECT review_id, task, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM lists)
    WHERE json_type(item) = 'OBJECT'
), classes AS (
    SELECT review_id,
           CASE WHEN said IN ('label_0', 'negative') THEN 'Negative'
                WHEN said IN ('label_2', 'positive') THEN 'Positive' ELSE 'Neutral' END AS class,
           min(place) AS first_place, arg_max(score, place) AS score
    FROM entries
    WHERE task = 'sentiment'
    GROUP BY ALL
)
SELECT review_id, coalesce(first(class ORDER BY score DESC, first_place), 'Neutral') AS label,
       sum(CASE class WHEN 'Positive' THEN score WHEN 'Negative' THEN -score ELSE 0 END) AS polarity,
       coalesce(max(score), 0.5) AS confidence,
       review_id IN (SELECT review_id FROM entries
                     WHERE task = 'irony' AND said IN ('irony', 'ironic') AND score > 0.65)
           AS sarcasm_flag
FROM lists
LEFT JOIN classes USING (review_id)
WHERE task = 'sentiment'
GROUP BY review_id
