WITH checks AS (
    SELECT unnest(['row_count', 'cancel_rate', 'date_span', 'negative_adr', 'missing_pct', 'grade', 'regressors'])
               AS check_name,
           unnest([
               total_rows, cancellation_rate, date_max - date_min, (SELECT count(*) FROM bookings WHERE adr < 0),
               total_missing_pct, ascii(grade) - ascii('A'),
               (SELECT list_count(list_value(*COLUMNS(*)))
                FROM (SELECT max(COLUMNS(* EXCLUDE (market_id, ds, loaded_at))) FROM external_regs))
           ])::DOUBLE AS observed
    FROM $quality_report
)
SELECT *, coalesce(CASE check_name
    WHEN 'row_count' THEN observed >= 10000
    WHEN 'cancel_rate' THEN observed BETWEEN 0.10 AND 0.60
    WHEN 'date_span' THEN observed >= 365
    WHEN 'negative_adr' THEN observed = 0
    WHEN 'missing_pct' THEN observed < 20
    WHEN 'grade' THEN observed <= 2
    WHEN 'regressors' THEN observed = 8
END, false) AS passed
FROM checks
