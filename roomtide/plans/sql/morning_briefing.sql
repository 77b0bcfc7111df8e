WITH totals AS (
    SELECT hotel_id, sum(revenue) AS revenue, sum(total_bookings)::BIGINT AS n_bookings
    FROM $recent_kpi_days
    WHERE age <= 7
    GROUP BY hotel_id
), alerted AS (
    SELECT hotel_id, list(alert ORDER BY alert NOT LIKE '%cancel%', alert NOT LIKE '%occupancy') AS alerts
    FROM $briefing_alerts
    GROUP BY hotel_id
), advised AS (
    SELECT hotel_id, list(action ORDER BY action_no) AS actions FROM $briefing_actions GROUP BY hotel_id
)
SELECT hotel_id, DATE '2025-01-01' AS as_of, latest['occupancy'] AS occupancy, latest['adr'] AS adr,
       latest['revpar'] AS revpar, latest['cancel_rate'] AS cancel_rate, revenue, n_bookings,
       trend['occupancy'] AS occupancy_trend, trend['adr'] AS adr_trend, trend['revpar'] AS revpar_trend,
       trend['cancel_rate'] AS cancel_rate_trend, outlook[1:7] AS outlook, alerts, actions, grade
FROM $briefing_inputs
JOIN totals USING (hotel_id)
JOIN alerted USING (hotel_id)
JOIN advised USING (hotel_id)
JOIN $hotel_quality_gate USING (hotel_id)
