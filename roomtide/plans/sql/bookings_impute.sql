WITH filled AS (
    SELECT booking_id,
           coalesce(children, median(children) OVER ()) AS children,
           coalesce(adr, median(adr) OVER ()) AS adr,
           coalesce(days_in_waiting_list, median(days_in_waiting_list) OVER ()) AS days_in_waiting_list,
           coalesce(meal, (SELECT meal FROM bookings GROUP BY 1 ORDER BY count(meal) DESC, 1 LIMIT 1), 'BB') AS meal,
           coalesce(country, (SELECT country FROM bookings GROUP BY 1 ORDER BY count(country) DESC, 1 LIMIT 1), 'BB')
               AS country,
           list_count([b.children, b.adr, b.days_in_waiting_list]) + list_count([b.meal, b.country]) AS n_given
    FROM bookings b
)
SELECT * EXCLUDE (n_given),
       (list_count([children, adr, days_in_waiting_list]) + list_count([meal, country]) - n_given)::INT AS n_filled
FROM filled
