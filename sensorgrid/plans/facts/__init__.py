"""Jobs that join live and archived sensor readings with wind and regulatory PM2.5 data."""
