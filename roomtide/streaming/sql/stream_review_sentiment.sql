SELECT hotel_id, date_trunc('week', make_timestamp(epoch_us(received_at)))::DATE AS week_start, count(*) AS n_reviews,
       count(*) FILTER (label = 'Positive') AS n_positive, count(*) FILTER (label = 'Neutral') AS n_neutral,
       count(*) FILTER (label = 'Negative') AS n_negative, avg(polarity) AS avg_polarity
FROM $keyed_reviews
JOIN $lexicon_sentiment USING (review_id)
GROUP BY ALL
