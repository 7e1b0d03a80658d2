"""Explicit schemas for the raw and fact tables. Schemas are never inferred from the files."""

RAW_SCHEMAS = {
    "sensor_readings": """
        entry_id bigint, sensor_id bigint, created_at timestamp, lat double, lon double,
        device_loc_typ string, high_reading_flag int, um1_0 double, um2_5 double, um10_0 double,
        pm2_5_atm double, rssi double, temperature double, humidity double""",
    "sensor_snapshots": """
        record_id bigint, file_name string, sensor_id bigint, parent_id bigint, sensor_name string,
        lat double, lon double, last_seen bigint, age bigint, device_loc_typ string,
        sensor_type string, hidden string, high_reading_flag int, a_h string, is_owner int,
        pm2_5_value string, temp_f string, humidity string, pressure string, stats string,
        primary_id string, primary_read_key string, secondary_id string,
        secondary_read_key string""",
    "feed_payloads": """
        fetch_id bigint, sensor_id bigint, channel string, fetched_at timestamp, http_status int,
        body string""",
    "weather_lines": "line_id bigint, file_name string, raw_line string",
    "monitor_records": """
        record_id bigint, lat double, lon double, utc timestamp, pollutant string, unit string,
        concentration double, raw_concentration double, aqi double, category int,
        site_name string, agency_name string, full_aqs_code string, intl_aqs_code string""",
    "addresses": """
        address_id bigint, lat double, lon double, country string, state string, county string,
        city string, zipcode string""",
    "emitters": """
        emitter_id bigint, facility_name string, street string, city string, lat double,
        lon double, pm double""",
    "map_requests": "request_id bigint, requested_at timestamp, sw string, ne string, q string",
    "station_lines": "line_id bigint, raw_line string",
    "zip_areas": """
        zipcode string, lat double, lon double, country string, state string, county string,
        city string, msa string, pmsa string, metro_name string""",
    "area_shapes": "feature_id bigint, area_name string, geojson string",
    "raster_tiles": """
        tile_id bigint, raster string, band int, west double, north double, pixel_w double,
        pixel_h double, row_off int, col_off int, height int, width int, pixels array<int>""",
}

# Partition column for unpacked poll records.
POLL_DATE = "poll_date"

FACT_SCHEMA = """
    sensor_id bigint, ts timestamp, local_date date,
    um0_3 double, um0_5 double, um1_0 double, um2_5 double, um5_0 double, um10_0 double,
    pm1_0 double, pm10_0 double, pm1_0_atm double, pm2_5_atm double, pm10_0_atm double,
    uptime double, rssi double, temperature double, humidity double, pm2_5_cf_1 double,
    sensor_name string, parent_id bigint, device_loc_typ string, lat double, lon double,
    is_owner boolean, primary_id string, primary_read_key string, secondary_id string,
    secondary_read_key string, high_reading_flag boolean, a_h boolean, hidden boolean,
    country string, state string, county string, city string, zipcode string,
    wban_number string, call_sign string, report_modifier string, wind_data boolean,
    wind_direction string, wind_speed double, gusts boolean, gust_speed double,
    variable_winds boolean, variable_wind_info string, sys_maint_reqd boolean, `interval` string,
    zulu_time string, rec_length int, num_fields int,
    site string, monitor_pm25 double, raw_concentration double, aqi double, category int,
    unit string, agency_name string, full_aqs_code string, intl_aqs_code string"""
MONTHLY_FACT_SCHEMA = f"""{FACT_SCHEMA},
    local_month string, wkday int, daytype string, timeofday string, wind_compass string"""
