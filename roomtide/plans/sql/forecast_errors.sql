-- Each logged forecast day once, with its percentage error where it can be scored.
SELECT *, if(yhat > 0, abs(y - yhat) / y, NULL) AS miss
FROM (SELECT DISTINCT * FROM forecast_log WHERE metric IN ('occupancy', 'adr', 'revenue'))
LEFT JOIN $positive_actuals USING (hotel_id, metric, ds)
