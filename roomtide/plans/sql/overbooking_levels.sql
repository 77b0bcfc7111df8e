-- The 31 levels of every row of a table named plans, which the enclosing statement defines.
-- The normal probability comes from its Taylor series, which is exact enough within 4.5 deviations.
SELECT *,
       round(0.5 + exp(-z * z / 2) / sqrt(2 * pi())
           * list_sum([z * pow(2 * z * z, k) * gamma(k + 1) / gamma(2 * k + 2) FOR k IN range(50)]), 4) AS p_walk,
       if(surplus > 1e-9, surplus, 0) AS e_walk,
       if(surplus < -1e-9, -surplus, 0) AS e_empty,
       least(capacity + surplus, capacity) * avg_revenue AS e_revenue,
       e_walk * c_walk AS e_walk_cost,
       e_revenue - e_walk_cost - e_empty * c_empty AS e_profit
FROM (
    SELECT *, delta - expected_cancels AS surplus, least(greatest(surplus / sd_cancels, -4.5), 4.5) AS z
    FROM (SELECT *, unnest(range(31))::INT AS delta FROM plans)
)
