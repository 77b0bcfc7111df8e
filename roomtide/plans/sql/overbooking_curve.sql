WITH plans AS (SELECT * FROM $overbooking_inputs WHERE valid)
SELECT request_id, delta, p_walk, e_walk, e_empty, e_revenue, e_walk_cost, e_profit, delta < 20 AS in_sensitivity
FROM $overbooking_levels
