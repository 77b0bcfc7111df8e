WITH lines AS (
    SELECT line_id, hotel_id, country, meal,
           TRY_CAST(COLUMNS('is_canceled|arrival_date_(year|day)|nights|adults|babies') AS INT),
           TRY_CAST(adr AS DOUBLE) AS sent_adr,
           coalesce(TRY_CAST(children AS DOUBLE), 0) AS children,
           list_position([monthname(make_date(2000, m, 1)) FOR m IN range(1, 13)], arrival_date_month) AS month_no
    FROM $feed_lines
    WHERE reason IS NULL AND origin IN (SELECT origin FROM $feed_source_select WHERE chosen)
), derived AS (
    SELECT *,
           CASE WHEN arrival_date_year BETWEEN 1900 AND 2100
                THEN TRY(make_date(arrival_date_year, month_no, arrival_date_day_of_month)) + INTERVAL 7 YEAR
           END::DATE AS arrival_date,
           CASE WHEN sent_adr <= 0 OR sent_adr > 5000
                THEN (SELECT median(sent_adr) FROM lines WHERE sent_adr > 0 AND sent_adr < 1000)
                ELSE sent_adr
           END AS adr,
           stays_in_weekend_nights + stays_in_week_nights AS total_stay
    FROM lines
)
SELECT line_id, hotel_id, arrival_date, year(arrival_date)::INT AS arrival_date_year,
       week(arrival_date)::INT AS arrival_date_week, is_canceled, children, coalesce(country, 'UNK') AS country,
       coalesce(meal, 'Undefined') AS meal, adr, total_stay, adults + children + babies AS total_guests,
       if(is_canceled = 1, 0, adr * total_stay) AS revenue, 'real' AS source
FROM derived
