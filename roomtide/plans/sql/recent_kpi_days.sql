-- The daily KPI rows with their age: 1 on a hotel's last day.
SELECT *, row_number() OVER (PARTITION BY hotel_id ORDER BY ds DESC) AS age
FROM $daily_kpis_build
