WITH pairs AS (
    SELECT review_id, unnest(body ->> '$.labels[*]') AS topic, unnest(body -> '$.scores[*]') AS score,
           generate_subscripts(body -> '$.scores[*]', 1) AS place
    FROM $hosted_bodies
    WHERE task = 'aspects'
), mentions AS (
    SELECT review_id, topic, last(score ORDER BY place) AS score FROM pairs WHERE place IS NOT NULL GROUP BY ALL
), topics(topic, aspect) AS (
    VALUES ('room quality', 'room'), ('staff service', 'service'), ('food and dining', 'food'),
           ('value for money', 'value'), ('location and surroundings', 'location')
)
SELECT review_id, aspect, TRY_CAST(score AS DOUBLE) AS mention_score,
       (2 * mention_score - 1) * abs(polarity) AS aspect_score,
       if(aspect_score >= 0.1 - 1e-9, 'green', if(aspect_score <= -0.1 + 1e-9, 'red', 'amber')) AS band
FROM mentions
JOIN topics USING (topic)
JOIN $hosted_reply_parse USING (review_id)
WHERE json_type(score) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND mention_score > 0.25
