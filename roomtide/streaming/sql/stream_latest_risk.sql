SELECT booking_id, score_id, scored_at, cancel_prob, n_scores, peak_prob,
       if(cancel_prob > 0.70, 'HIGH', if(cancel_prob > 0.50, 'MODERATE', 'LOW')) AS risk_level
FROM $latest_scores
JOIN (SELECT booking_id, count(DISTINCT score_id) AS n_scores, max(cancel_prob) AS peak_prob
      FROM score_log
      WHERE cancel_prob BETWEEN 0 AND 1
      GROUP BY booking_id) USING (booking_id)
