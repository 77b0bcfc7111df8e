-- Each booking's latest valid score per model version, with the outcome.
SELECT model_version, hotel_id, cancel_prob, is_canceled = 1 AS positive
FROM score_log
JOIN bookings USING (booking_id)
WHERE cancel_prob BETWEEN 0 AND 1
QUALIFY row_number() OVER (PARTITION BY model_version, booking_id ORDER BY scored_at DESC, score_id DESC) = 1
