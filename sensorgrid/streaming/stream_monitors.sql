SELECT site, pollutant, ts, record_id, local_month, concentration, aqi FROM ingest_monitors
