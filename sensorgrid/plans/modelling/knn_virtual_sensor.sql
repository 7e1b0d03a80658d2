SELECT entry_id, sensor_id, actual, list_avg(nearest[1:32]) AS predicted
FROM nearest_training_readings
