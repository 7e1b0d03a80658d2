"""Reports on the sensor network and its data quality."""
