WITH days AS (
    SELECT market_id, unnest(generate_series(DATE '2019-01-01', DATE '2025-08-04', INTERVAL 1 DAY))::DATE AS ds
    FROM (SELECT DISTINCT market_id FROM external_regs)
)
SELECT market_id, ds, loaded_at IS NOT NULL AS observed, dayofyear(ds)::INT AS day_of_year,
       coalesce(last_value(temperature_c IGNORE NULLS) OVER forward,
                last_value(temperature_c IGNORE NULLS) OVER backward) AS temperature_c,
       coalesce(last_value(precipitation_mm IGNORE NULLS) OVER forward,
                last_value(precipitation_mm IGNORE NULLS) OVER backward) AS precipitation_mm,
       coalesce(last_value(local_events IGNORE NULLS) OVER forward,
                last_value(local_events IGNORE NULLS) OVER backward) AS local_events,
       coalesce(last_value(holiday_flag IGNORE NULLS) OVER forward,
                last_value(holiday_flag IGNORE NULLS) OVER backward) AS holiday_flag,
       coalesce(last_value(competitor_adr IGNORE NULLS) OVER forward,
                last_value(competitor_adr IGNORE NULLS) OVER backward) AS competitor_adr,
       coalesce(last_value(cpi_yoy IGNORE NULLS) OVER forward,
                last_value(cpi_yoy IGNORE NULLS) OVER backward) AS cpi_yoy,
       coalesce(last_value(consumer_confidence IGNORE NULLS) OVER forward,
                last_value(consumer_confidence IGNORE NULLS) OVER backward) AS consumer_confidence,
       coalesce(last_value(search_trend IGNORE NULLS) OVER forward,
                last_value(search_trend IGNORE NULLS) OVER backward) AS search_trend
FROM days
LEFT JOIN $first_readings USING (market_id, ds)
WINDOW forward AS (PARTITION BY market_id ORDER BY ds), backward AS (PARTITION BY market_id ORDER BY ds DESC)
