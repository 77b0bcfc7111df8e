WITH texts AS (
    SELECT DISTINCT review_id, text FROM reviews
), matches AS (
    SELECT * FROM (SELECT review_id, unnest(regexp_extract_all(lower(text), '\p{L}+')) AS term FROM texts)
    JOIN lexicon USING (term)
), scored AS (
    SELECT review_id, count(term) AS n_matches, coalesce(avg(polarity), 0) AS polarity,
           coalesce(avg(subjectivity), 0) AS subjectivity
    FROM texts
    LEFT JOIN matches USING (review_id)
    GROUP BY review_id
)
SELECT *, if(polarity > 0.1 + 1e-9, 'Positive', if(polarity < -0.1 - 1e-9, 'Negative', 'Neutral')) AS label,
       least(abs(polarity) * subjectivity + 0.35, 1) AS confidence
FROM scored
