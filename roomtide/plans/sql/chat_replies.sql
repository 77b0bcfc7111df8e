-- Every successful reply that is one JSON object once code fences are gone, with its typed fields.
-- A field's JSON text casts to a number or a flag only if it is one: text keeps its quotes.
WITH answers AS MATERIALIZED (
    SELECT reply_id, review_id, task, prompt, regexp_replace(body, '```(json)?', '', 'g') AS answer
    FROM model_replies
    WHERE http_status = 200 AND json_valid(answer)
)
SELECT reply_id, review_id, task, prompt,
       if(json_type(answer, '$.text') = 'VARCHAR', answer ->> '$.text', NULL) AS text,
       if(json_type(answer, '$.label') = 'VARCHAR', answer ->> '$.label', NULL) AS label,
       TRY_CAST((answer -> '$.polarity')::VARCHAR AS DOUBLE) AS polarity,
       TRY_CAST((answer -> '$.confidence')::VARCHAR AS DOUBLE) AS confidence,
       CASE (answer -> '$.sarcasm_flag')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END AS sarcasm_flag,
       [t ->> '$' FOR t IN json_extract(answer, '$.themes[*]') IF json_type(t) = 'VARCHAR'] AS themes,
       TRY_CAST((answer -> '$.aspects.room')::VARCHAR AS DOUBLE) AS aspect_room,
       TRY_CAST((answer -> '$.aspects.service')::VARCHAR AS DOUBLE) AS aspect_service,
       TRY_CAST((answer -> '$.aspects.food')::VARCHAR AS DOUBLE) AS aspect_food,
       TRY_CAST((answer -> '$.aspects.value')::VARCHAR AS DOUBLE) AS aspect_value,
       TRY_CAST((answer -> '$.aspects.location')::VARCHAR AS DOUBLE) AS aspect_location
FROM answers
WHERE json_type(answer) = 'OBJECT'
