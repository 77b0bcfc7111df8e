WITH runs AS (
    SELECT review_id, left(md5(plain_text), 20) AS text_key,
           if(received_at < TIMESTAMPTZ '2024-07-01 00:00:00+00', 1, 2) AS run
    FROM $keyed_reviews
)
SELECT text_key, min(run) AS added_in_run, min(label) AS label, min(polarity) AS polarity,
       min(confidence) AS confidence, count(*) AS n_reviews,
       if(min(run) = 1, count(*) FILTER (run = 2), 0) AS cache_hits
FROM runs
JOIN $lexicon_sentiment USING (review_id)
GROUP BY text_key
