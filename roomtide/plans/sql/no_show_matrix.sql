SELECT hotel_id, day_name,
       max(cancel_rate) FILTER (month_name = 'January') AS january,
       max(cancel_rate) FILTER (month_name = 'February') AS february,
       max(cancel_rate) FILTER (month_name = 'March') AS march,
       max(cancel_rate) FILTER (month_name = 'April') AS april,
       max(cancel_rate) FILTER (month_name = 'May') AS may,
       max(cancel_rate) FILTER (month_name = 'June') AS june,
       max(cancel_rate) FILTER (month_name = 'July') AS july,
       max(cancel_rate) FILTER (month_name = 'August') AS august,
       max(cancel_rate) FILTER (month_name = 'September') AS september,
       max(cancel_rate) FILTER (month_name = 'October') AS october,
       max(cancel_rate) FILTER (month_name = 'November') AS november,
       max(cancel_rate) FILTER (month_name = 'December') AS december
FROM $no_show_heatmap
GROUP BY ALL
