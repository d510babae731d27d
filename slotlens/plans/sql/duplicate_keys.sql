-- Exact (ds, pid) keys stored more than once, malformed ds included.
SELECT ds, pid, count(*) AS rows,
  count(DISTINCT {'a': adzone_name, 'b': request_pv, 'c': active_ratio, 'd': effect_pv, 'e': click_cnt, 'f': est_revenue}) AS versions,
  min(id) AS first_id, max(id) AS last_id,
  to_timestamp(arg_min(create_time, id)) AS first_seen, to_timestamp(arg_max(create_time, id)) AS last_seen
FROM slot_metrics GROUP BY ds, pid HAVING count(*) >= 2
