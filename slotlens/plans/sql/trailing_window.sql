-- Stored rows with a real slot day on or after 2025-05-01 minus 30 days.
SELECT id, ds, day, pid, adzone_name, request_pv, active_ratio, effect_pv, click_cnt, est_revenue, create_time
FROM (
  SELECT *, CASE WHEN regexp_full_match(ds, '[0-9]{8}') THEN CAST(try_strptime(ds, '%Y%m%d') AS DATE) END AS day
  FROM slot_metrics
) WHERE day >= DATE '2025-05-01' - INTERVAL 30 DAY
