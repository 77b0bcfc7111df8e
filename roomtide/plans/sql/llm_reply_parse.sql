SELECT review_id, reply_id, coalesce(label, 'Neutral') AS label, coalesce(polarity, 0) AS polarity,
       coalesce(confidence, 0.5) AS confidence, coalesce(sarcasm_flag, false) AS sarcasm_flag,
       coalesce(array_to_string(themes, ', '), '') AS themes, COLUMNS('aspect_')
FROM $chat_replies
WHERE task = 'llm' AND review_id IS NOT NULL
QUALIFY reply_id = min(reply_id) OVER (PARTITION BY review_id)
