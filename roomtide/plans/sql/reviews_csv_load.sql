SELECT review_id, hotel_id, review_date, nationality, score, text, received_at
FROM reviews
