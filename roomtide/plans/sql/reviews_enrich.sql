WITH aspects AS (
    SELECT review_id,
           max(aspect_score) FILTER (aspect = 'room') AS aspect_room,
           max(aspect_score) FILTER (aspect = 'service') AS aspect_service,
           max(aspect_score) FILTER (aspect = 'food') AS aspect_food,
           max(aspect_score) FILTER (aspect = 'value') AS aspect_value,
           max(aspect_score) FILTER (aspect = 'location') AS aspect_location
    FROM $aspect_scores
    GROUP BY review_id
), results AS (
    SELECT *, 'hosted' AS nlp_engine, 1 AS choice
    FROM $hosted_reply_parse LEFT JOIN aspects USING (review_id) JOIN $review_themes USING (review_id)
    UNION ALL BY NAME
    SELECT *, 'llm' AS nlp_engine, 2 AS choice FROM $llm_reply_parse
    UNION ALL BY NAME
    SELECT *, false AS sarcasm_flag, '' AS themes, 'lexicon' AS nlp_engine, 3 AS choice FROM $lexicon_sentiment
), sources AS (
    SELECT review_id, hotel_id, min(review_id) OVER (PARTITION BY plain_text) AS analysed_review_id
    FROM $keyed_reviews
)
SELECT s.*, label AS sentiment_label, polarity AS sentiment_polarity, confidence AS sentiment_confidence,
       sarcasm_flag, themes, aspect_room, aspect_service, aspect_food, aspect_value, aspect_location, nlp_engine
FROM sources s
JOIN results r ON r.review_id = s.analysed_review_id
QUALIFY choice = min(choice) OVER (PARTITION BY s.review_id)
