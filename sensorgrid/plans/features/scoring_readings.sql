-- The plausible readings of each hour's first slot.
SELECT * FROM clean_readings WHERE epoch(ts) % 3600 = 0 AND um2_5 < 300
