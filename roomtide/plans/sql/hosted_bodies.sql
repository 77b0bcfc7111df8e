-- Per review and task, the body of the first successful reply that is valid JSON.
SELECT review_id, task, arg_min(body, reply_id) AS body
FROM model_replies
WHERE review_id IS NOT NULL AND http_status = 200 AND json_valid(body)
GROUP BY ALL
