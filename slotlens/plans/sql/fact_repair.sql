-- One row per exact (ds, pid) of rows with a real slot day; texts from the largest id.
WITH v AS (
  SELECT * FROM slot_metrics
  WHERE regexp_full_match(ds, '[0-9]{8}') AND try_strptime(ds, '%Y%m%d') IS NOT NULL
), g AS (
  SELECT ds, pid,
    arg_max({'adzone_name': adzone_name, 'request_pv': request_pv, 'active_ratio': active_ratio,
             'effect_pv': effect_pv, 'click_cnt': click_cnt, 'est_revenue': est_revenue}, id) AS t,
    min(id) AS first_id, max(id) AS last_id,
    arg_min(create_time, id) AS first_ct, arg_max(create_time, id) AS last_ct, count(*) AS versions
  FROM v GROUP BY ds, pid
)
SELECT ds, pid, CAST(strptime(ds, '%Y%m%d') AS DATE) AS day,
  t.adzone_name, t.request_pv, t.active_ratio, t.effect_pv, t.click_cnt, t.est_revenue,
  first_id, last_id, to_timestamp(first_ct) AS first_seen, to_timestamp(last_ct) AS last_seen, versions
FROM g
