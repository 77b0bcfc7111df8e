WITH means AS (
    SELECT hotel_id, min(ds) AS period_start, max(ds) AS period_end, avg(occupancy_rate) AS avg_occupancy,
           avg(avg_adr) AS avg_adr, avg(revpar) AS avg_revpar, avg(cancellation_rate) AS avg_cancel_rate,
           sum(revenue) AS total_revenue
    FROM $recent_kpi_days
    WHERE age <= 30
    GROUP BY hotel_id
)
SELECT *,
       if(avg_occupancy + 1e-9 >= 0.70, 'green', if(avg_occupancy + 1e-9 >= 0.50, 'amber', 'red')) AS occupancy_status,
       CASE WHEN avg_adr + 1e-9 >= 100 THEN 'green' WHEN avg_adr + 1e-9 >= 70 THEN 'amber'
            WHEN avg_adr IS NOT NULL THEN 'red' END AS adr_status,
       if(avg_cancel_rate - 1e-9 <= 0.20, 'green', if(avg_cancel_rate - 1e-9 <= 0.35, 'amber', 'red')) AS cancel_status
FROM means
