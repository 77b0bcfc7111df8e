WITH guests AS (
    SELECT DISTINCT request_id,
           coalesce(adr, 180) > 150 AND coalesce(children, 0) = 0
               AND coalesce(adults, 2) + coalesce(children, 0) + coalesce(babies, 0) <= 2 AS is_couple,
           children > 0 OR babies > 0 AS is_family,
           country IN ('USA', 'AUS', 'JPN', 'SGP', 'BRA', 'CAN') AS flies_in,
           total_of_special_requests >= 2 AS has_wishes,
           meal IN ('HB', 'FB') AS dines_in,
           total_stay >= 5 AS stays_long,
           is_repeated_guest = 1 OR coalesce(hotel, 'Resort Hotel') = 'Resort Hotel' AS is_welcomed
    FROM booking_requests
)
SELECT request_id, service, affinity::DOUBLE AS affinity
FROM (
    SELECT request_id, if(is_couple, 0.8, 0) AS spa_treatment, if(is_family, 0.85, 0) AS family_package,
           if(flies_in, 0.7, 0) AS airport_transfer, if(has_wishes, 0.6, 0) AS room_upgrade,
           if(stays_long, 0.55, 0) AS late_checkout, 0.0 AS early_checkin,
           if(dines_in, 0.5, 0) AS restaurant_reservation, if(is_welcomed, 0.65, 0) AS wine_welcome,
           if(is_couple, 0.7, 0) AS couples_package, if(is_family, 0.75, 0) AS kids_club
    FROM guests
) UNPIVOT (affinity FOR service IN (COLUMNS(* EXCLUDE (request_id))))
