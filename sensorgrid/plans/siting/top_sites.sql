SELECT request_id, place AS pick, x, y, lat, lon, score FROM ranked_candidates WHERE place <= q
