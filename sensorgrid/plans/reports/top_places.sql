WITH listed(list_kind, in_country, in_state, place) AS (
    SELECT 'country', '', '', country FROM current_sensors
    UNION ALL
    SELECT 'state', country, '', state FROM current_sensors WHERE country <> ''
    UNION ALL
    SELECT 'city', country, '', city FROM current_sensors WHERE country <> ''
    UNION ALL
    SELECT 'state_city', country, state, city FROM current_sensors WHERE country <> '' AND state <> ''
)
SELECT list_kind, in_country, in_state, (row_number() OVER (
        PARTITION BY list_kind, in_country, in_state ORDER BY count(*) DESC, place))::INT AS place_rank,
    place, count(*) AS n_sensors
FROM listed
WHERE place <> ''
GROUP BY list_kind, in_country, in_state, place
QUALIFY place_rank <= 5
