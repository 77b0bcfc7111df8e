SELECT reply_id, text, label, polarity, confidence, sarcasm_flag, prompt AS prompt_template, 'teacher' AS source,
       count(*) OVER (PARTITION BY label) AS label_rows
FROM $chat_replies
WHERE task = 'teacher'
