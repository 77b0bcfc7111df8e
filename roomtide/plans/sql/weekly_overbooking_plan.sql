WITH weeks AS (
    SELECT hotel_id, date_trunc('week', arrival_date)::DATE AS week_start, count(*) AS n_bookings,
           sum(cancel_prob) AS expected_cancels, avg(coalesce(adr, 120) * total_stay) AS avg_revenue,
           sqrt(sum(cancel_prob) * (1 - avg(cancel_prob))) + 1e-9 AS sd_cancels
    FROM bookings
    JOIN $latest_scores USING (booking_id)
    WHERE arrival_date IS NOT NULL
    GROUP BY ALL
), plans AS (
    SELECT weeks.*, (hotel_id, week_start) AS request_id, 7 * if(capacity > 0, capacity, 120) AS capacity,
           500 AS c_empty, 1500 AS c_walk, 0.05 AS max_walk_prob
    FROM weeks
    LEFT JOIN hotels USING (hotel_id)
)
SELECT hotel_id, week_start, n_bookings, capacity, expected_cancels, feasible, optimal_overbooking, p_walk, e_profit
FROM $overbooking_choice
