WITH known AS (
    SELECT lat, lon, country, state, county, city, zipcode
    FROM (SELECT * REPLACE (round(lat, 6) AS lat, round(lon, 6) AS lon) FROM addresses)
    QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY address_id) = 1
), unseen AS (
    SELECT round(lat, 6) AS lat, round(lon, 6) AS lon FROM consolidate_registry
    EXCEPT SELECT lat, lon FROM known
), places AS (
    SELECT * FROM zip_areas WHERE $position(lat, lon)
)
SELECT *, false AS is_new FROM known
UNION ALL
SELECT u.lat, u.lon, coalesce(country, ''), coalesce(state, ''), coalesce(county, ''),
    coalesce(city, ''), coalesce(zipcode, ''), true
FROM unseen u LEFT JOIN places p ON true
QUALIFY row_number() OVER (
    PARTITION BY u.lat, u.lon ORDER BY $km(u.lat, u.lon, p.lat, p.lon), zipcode) = 1
