WITH days AS (
    SELECT *, max(ds) OVER (PARTITION BY hotel_id) < DATE '2025-01-01' AS is_fallback,
           count(*) FILTER (ds >= DATE '2025-01-01') OVER (PARTITION BY hotel_id ORDER BY ds) AS from_today,
           row_number() OVER (PARTITION BY hotel_id ORDER BY ds DESC) AS from_end
    FROM $current_runs
    WHERE metric = 'occupancy'
), periods AS (
    SELECT hotel_id, min(ds) AS period_start, max(ds) AS period_end, is_fallback,
           avg(least(greatest(yhat, 0), 1)) AS forecast_occupancy, list(month(ds)) AS months
    FROM days
    WHERE if(is_fallback, from_end, from_today) BETWEEN 1 AND 30
    GROUP BY ALL
), compared AS (
    SELECT p.hotel_id, period_start, period_end, is_fallback, forecast_occupancy,
           coalesce(avg(occupancy_rate) FILTER (k.year < 2025 AND list_contains(months, k.month)), 0.65)
               AS historical_occupancy
    FROM periods p
    LEFT JOIN $daily_kpis_build k USING (hotel_id)
    GROUP BY ALL
)
SELECT *, forecast_occupancy / greatest(historical_occupancy, 0.01) AS demand_index,
       if(demand_index > 1.10 + 1e-9, 'strong', if(demand_index < 0.90 - 1e-9, 'soft', 'normal')) AS demand_label
FROM compared
