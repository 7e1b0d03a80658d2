-- The scoring hours of the newest local date that has any.
SELECT DISTINCT ts FROM scoring_readings QUALIFY $local(ts)::DATE = max($local(ts)::DATE) OVER ()
