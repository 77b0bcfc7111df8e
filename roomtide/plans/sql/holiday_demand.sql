SELECT hotel_id, year,
       strftime(ds, '%m-%d') IN (
           '01-01', '04-10', '04-11', '04-25', '05-01', '06-10', '08-15', '10-05', '11-01', '12-01', '12-08', '12-25'
       ) AS is_holiday,
       count(*) AS n_days, avg(occupancy_rate) AS avg_occupancy, avg(avg_adr) AS avg_adr, avg(revenue) AS avg_revenue
FROM $daily_kpis_build
GROUP BY ALL
