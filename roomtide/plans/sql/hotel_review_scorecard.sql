WITH opinions AS (
    SELECT hotel_id, date_trunc('month', review_date)::DATE AS month_start, count(*) AS n_reviews,
           avg(score) AS avg_score, count(*) FILTER (sentiment_label = 'Positive') AS n_positive,
           count(*) FILTER (sentiment_label = 'Negative') AS n_negative, count(*) FILTER (sarcasm_flag) AS n_sarcastic,
           avg(sentiment_polarity) AS avg_polarity, avg(COLUMNS('aspect_'))
    FROM $reviews_enrich
    JOIN $keyed_reviews USING (review_id, hotel_id)
    WHERE review_date IS NOT NULL
    GROUP BY hotel_id, month_start
), business AS (
    SELECT hotel_id, make_date(year, month, 1) AS month_start, avg(occupancy_rate) AS avg_occupancy,
           sum(revenue) AS revenue
    FROM $daily_kpis_build
    GROUP BY ALL
)
SELECT * FROM opinions LEFT JOIN business USING (hotel_id, month_start)
