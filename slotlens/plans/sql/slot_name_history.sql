-- Per slot, the periods during which its name stayed the same, in id order.
WITH s AS (SELECT pid, id, adzone_name, create_time,
             lag(id) OVER (PARTITION BY pid ORDER BY id) AS prev_id,
             lag(adzone_name) OVER (PARTITION BY pid ORDER BY id) AS prev_name FROM slot_metrics),
f AS (SELECT *, CASE WHEN prev_id IS NULL OR adzone_name IS DISTINCT FROM prev_name THEN 1 ELSE 0 END AS start FROM s),
n AS (SELECT *, sum(start) OVER (PARTITION BY pid ORDER BY id ROWS UNBOUNDED PRECEDING) AS version FROM f),
v AS (SELECT pid, version, min(id) AS from_id, max(id) AS to_id, arg_min({'n': adzone_name}, id).n AS adzone_name,
             to_timestamp(arg_min(create_time, id)) AS valid_from FROM n GROUP BY pid, version)
SELECT pid, CAST(version AS INTEGER) AS version, adzone_name,
  CASE WHEN adzone_name IS NULL THEN '未知' ELSE coalesce((SELECT r.keyword FROM media_rules r WHERE strpos(v.adzone_name, r.keyword) > 0 ORDER BY r.rule_pos LIMIT 1), '其他') END AS media,
  from_id, to_id, valid_from, lead(valid_from) OVER (PARTITION BY pid ORDER BY version) AS valid_to
FROM v
