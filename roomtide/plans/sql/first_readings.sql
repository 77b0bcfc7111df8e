-- The first loaded row of each market and day.
SELECT *
FROM external_regs
QUALIFY row_number() OVER (PARTITION BY market_id, ds ORDER BY loaded_at) = 1
