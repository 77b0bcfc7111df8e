SELECT hotel_id, sum(n_bookings)::BIGINT AS total_bookings, sum(gross_revenue) AS total_gross_revenue,
       sum(commission_cost) AS total_commission, sum(net_revenue) AS total_net_revenue,
       if(total_gross_revenue = 0, 0, total_commission / total_gross_revenue) AS blended_take_rate
FROM $channel_mix
GROUP BY hotel_id
