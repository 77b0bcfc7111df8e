WITH markets AS (
    SELECT market_id, avg(local_events) AS events, avg(competitor_adr) AS rivals
    FROM (SELECT * FROM $first_readings WHERE ds >= DATE '2025-01-01'
          QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY ds) <= 30)
    GROUP BY market_id
), steps AS (
    SELECT d.*, if(current_adr > 0, current_adr, 120) AS rate,
           least(greatest(0.40 * (demand_index - 1), -0.15), 0.25) AS by_demand,
           if(events > 0.20 + 1e-9, least(by_demand + 0.05, 0.25), by_demand) AS by_events,
           rate * (1 + by_events) / if(rivals > 0, rivals, rate) - 1 AS gap,
           CASE WHEN gap > 0.15 + 1e-9 THEN least(by_events, 0.08)
                WHEN gap < -0.10 - 1e-9 THEN greatest(by_events, 0) ELSE by_events END AS by_rivals
    FROM $demand_index d
    LEFT JOIN hotels USING (hotel_id)
    LEFT JOIN markets USING (market_id)
)
SELECT hotel_id, demand_index, rate AS current_adr, greatest(rate * (1 + by_rivals), 60) AS recommended_adr,
       100 * (recommended_adr / rate - 1) AS price_change_pct,
       recommended_adr * forecast_occupancy - rate * historical_occupancy AS revpar_uplift,
       CASE WHEN demand_index + 1e-9 >= 1.15 THEN 'YIELD MAXIMISATION'
            WHEN demand_index + 1e-9 >= 1.05 THEN 'RATE GROWTH'
            WHEN demand_index + 1e-9 >= 0.95 THEN 'HOLD'
            WHEN demand_index + 1e-9 >= 0.85 THEN 'STIMULATE'
            ELSE 'FIRE SALE' END AS strategy
FROM steps
