SELECT emitter_id, facility_name, lat, lon, pm, pm >= 1 AS is_major
FROM emitters
WHERE $position(lat, lon) AND isfinite(pm) AND pm >= 0.1
