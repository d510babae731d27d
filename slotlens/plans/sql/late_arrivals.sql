-- Stored rows that arrived more than one UTC+8 day after their slot day.
SELECT id, ds, pid, day, to_timestamp(create_time) AS arrived_at,
  CAST(date_diff('day', day, CAST(make_timestamp(create_time * 1000000) + INTERVAL 8 HOUR AS DATE)) AS INTEGER) AS lag_days
FROM (SELECT *, CAST(strptime(ds, '%Y%m%d') AS DATE) AS day FROM slot_metrics WHERE regexp_full_match(ds, '[0-9]{8}') AND try_strptime(ds, '%Y%m%d') IS NOT NULL)
WHERE date_diff('day', day, CAST(make_timestamp(create_time * 1000000) + INTERVAL 8 HOUR AS DATE)) > 1
