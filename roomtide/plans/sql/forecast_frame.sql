SELECT hotel_id, metric, ds, y, if(ds <= DATE '2024-06-30', 'train', 'test') AS split,
       (temperature_c - min(temperature_c) OVER s)
           / coalesce(nullif(max(temperature_c) OVER s - min(temperature_c) OVER s, 0), 1)
           AS temperature_c,
       (precipitation_mm - min(precipitation_mm) OVER s)
           / coalesce(nullif(max(precipitation_mm) OVER s - min(precipitation_mm) OVER s, 0), 1)
           AS precipitation_mm,
       (local_events - min(local_events) OVER s)
           / coalesce(nullif(max(local_events) OVER s - min(local_events) OVER s, 0), 1)
           AS local_events,
       (holiday_flag - min(holiday_flag) OVER s)
           / coalesce(nullif(max(holiday_flag) OVER s - min(holiday_flag) OVER s, 0), 1)
           AS holiday_flag,
       (competitor_adr - min(competitor_adr) OVER s)
           / coalesce(nullif(max(competitor_adr) OVER s - min(competitor_adr) OVER s, 0), 1)
           AS competitor_adr,
       (cpi_yoy - min(cpi_yoy) OVER s)
           / coalesce(nullif(max(cpi_yoy) OVER s - min(cpi_yoy) OVER s, 0), 1)
           AS cpi_yoy,
       (consumer_confidence - min(consumer_confidence) OVER s)
           / coalesce(nullif(max(consumer_confidence) OVER s - min(consumer_confidence) OVER s, 0), 1)
           AS consumer_confidence,
       (search_trend - min(search_trend) OVER s)
           / coalesce(nullif(max(search_trend) OVER s - min(search_trend) OVER s, 0), 1)
           AS search_trend
FROM $positive_actuals
LEFT JOIN hotels USING (hotel_id)
LEFT JOIN $regressor_calendar USING (market_id, ds)
WINDOW s AS (PARTITION BY hotel_id, metric)
