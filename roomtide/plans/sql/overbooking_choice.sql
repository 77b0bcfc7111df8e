-- The chosen level of every row of a table named plans, which the enclosing statement defines.
SELECT *, p_walk <= max_walk_prob AS feasible, delta AS optimal_overbooking,
       e_profit - first_value(e_profit) OVER (PARTITION BY request_id ORDER BY delta) AS profit_uplift
FROM $overbooking_levels
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY if(feasible, round(e_profit, 2), NULL) DESC, delta) = 1
