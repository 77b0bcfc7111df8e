-- Each booking's latest valid score.
SELECT *
FROM score_log
WHERE cancel_prob BETWEEN 0 AND 1
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY scored_at DESC, score_id DESC) = 1
