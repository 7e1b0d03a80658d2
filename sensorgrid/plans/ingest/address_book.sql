-- The first address of each position.
SELECT * FROM addresses QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY address_id) = 1
