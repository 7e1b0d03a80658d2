WITH markers AS (
    (SELECT 'sensor' AS layer, sensor_id::VARCHAR AS marker_id, lat, lon, sensor_name AS name,
        NULL AS street, NULL AS city, NULL::DOUBLE AS weight
    FROM daily_sensors QUALIFY local_date = max(local_date) OVER ())
    UNION ALL
    SELECT 'emitter', emitter_id::VARCHAR, lat, lon, facility_name, street, city, pm FROM emitters
    UNION ALL
    SELECT 'heat', x || '_' || y, lat, lon, NULL, NULL, NULL, CASE WHEN preds > 0 THEN ln(preds) END
    FROM weekly_cell_summary
)
SELECT * FROM markers WHERE $in_box(lat, lon)
