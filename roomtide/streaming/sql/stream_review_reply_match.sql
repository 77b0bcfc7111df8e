SELECT r.review_id, hotel_id,
       CASE task WHEN 'sentiment' THEN 'hosted' WHEN 'llm' THEN 'llm' ELSE 'lexicon' END AS engine,
       reply_id, (epoch_us(m.received_at) - epoch_us(r.received_at)) // 1000000 AS wait_seconds
FROM reviews r
LEFT JOIN model_replies m
       ON m.review_id = r.review_id AND http_status = 200 AND task IN ('sentiment', 'llm')
      AND epoch_us(m.received_at) BETWEEN epoch_us(r.received_at) AND epoch_us(r.received_at) + 3600000000
QUALIFY row_number() OVER (PARTITION BY r.review_id ORDER BY task = 'llm', reply_id) = 1
