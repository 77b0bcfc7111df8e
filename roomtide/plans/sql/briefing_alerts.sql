WITH figures AS (
    SELECT hotel_id, latest['cancel_rate'] AS cancel, earlier['cancel_rate'] AS cancel_before,
           latest['occupancy'] AS occupancy, outlook, list_max([d.yhat FOR d IN outlook]) AS peak
    FROM $briefing_inputs
), raised(hotel_id, alert, level, observed, peak_date) AS (
    SELECT hotel_id, 'high_cancellation', 'warning', cancel, NULL::DATE FROM figures WHERE cancel - 1e-9 > 0.35
    UNION ALL
    SELECT hotel_id, 'cancellations_rising', 'info', cancel, NULL FROM figures
    WHERE cancel - 1e-9 <= 0.35 AND cancel - 1e-9 > greatest(0.20, 1.3 * cancel_before)
    UNION ALL
    SELECT hotel_id, 'low_occupancy', 'warning', occupancy, NULL FROM figures WHERE occupancy + 1e-9 < 0.50
    UNION ALL
    SELECT hotel_id, 'strong_occupancy', 'good', occupancy, NULL FROM figures WHERE occupancy - 1e-9 > 0.85
    UNION ALL
    SELECT hotel_id, 'demand_spike', 'good', peak, list_min([d.ds FOR d IN outlook IF d.yhat = peak]) FROM figures
    WHERE len(outlook) = 30 AND peak - 1e-9 > greatest(0.80, 1.2 * occupancy)
)
SELECT * FROM raised
UNION ALL
SELECT hotel_id, 'stable', 'info', NULL, NULL FROM figures ANTI JOIN raised USING (hotel_id)
