SELECT booking_id, hotel_id, model_version, cancel_prob, threshold_pct / 100 AS threshold,
       CASE WHEN cancel_prob - 1e-9 > greatest(threshold + 0.20, 0.55) THEN 'HIGH'
            WHEN cancel_prob - 1e-9 > greatest(threshold, 0.30) THEN 'MODERATE' ELSE 'LOW' END AS risk_level,
       CASE risk_level WHEN 'HIGH' THEN 'deposit_or_overbook' WHEN 'MODERATE' THEN 'confirmation_call' ELSE 'none' END
           AS action,
       if(cancel_prob - 1e-9 > 0.60, 'red', if(cancel_prob - 1e-9 > 0.35, 'amber', 'green')) AS display_band
FROM $latest_scores
JOIN bookings USING (booking_id)
JOIN $threshold_sweep USING (model_version)
WHERE is_best
