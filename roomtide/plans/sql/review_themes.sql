WITH keywords(theme, pattern) AS (
    VALUES ('spa', 'spa|massage|wellness'), ('pool', 'pool|swim'), ('breakfast', 'breakfast|buffet|brunch'),
           ('room', 'room|bed'), ('suite', 'suite'), ('staff service', 'staff|concierge|recepti'),
           ('views', 'view|ocean|mountain'), ('dining', 'food|restaurant|dinner'), ('cleanliness', 'clean|dirty|dust'),
           ('noise', 'noisy|quiet'), ('connectivity', 'wifi|internet'), ('parking', 'parking'),
           ('check-in', 'checkin|check-in|arrival'), ('value', 'price|expensive|overpriced'),
           ('transport', 'transfer|airport'), ('location', 'location|central|beach')
)
SELECT review_id, count(theme)::INT AS n_themes,
       coalesce(array_to_string(list(theme ORDER BY theme)[1:4], ', '), '') AS themes
FROM (SELECT DISTINCT review_id, lower(text) AS text FROM reviews)
LEFT JOIN keywords ON regexp_matches(text, pattern)
GROUP BY review_id
