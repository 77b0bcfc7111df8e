WITH plans AS (SELECT * FROM $overbooking_inputs WHERE valid)
SELECT request_id, hotel_id, stay_date, feasible, optimal_overbooking, p_walk, e_revenue, e_walk_cost, e_profit,
       profit_uplift, if(delta = 0, 'none', if(p_walk < 0.02, 'low_risk', 'monitor')) AS advice,
       if(delta < 5, 'green', if(delta < 12, 'amber', 'red')) AS band
FROM $overbooking_choice
JOIN overbooking_requests USING (request_id)
