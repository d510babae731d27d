-- The dump's rows merged on (ds, pid), the largest dump id winning.
WITH m AS (
  SELECT line_no, regexp_extract(line, 'INSERT INTO `slot_monitor`\s*\(\s*`[^`]+`(?:\s*,\s*`[^`]+`){9}\s*\)\s*VALUES\s*\(\s*(-?[0-9]+)\s*,\s*(''(?:[^''\\]|\\.)*''|NULL)\s*,\s*(''(?:[^''\\]|\\.)*''|NULL)\s*,\s*(''(?:[^''\\]|\\.)*''|NULL)\s*,\s*(''(?:[^''\\]|\\.)*''|NULL)\s*,\s*(''(?:[^''\\]|\\.)*''|NULL)\s*,\s*(''(?:[^''\\]|\\.)*''|NULL)\s*,\s*(''(?:[^''\\]|\\.)*''|NULL)\s*,\s*(''(?:[^''\\]|\\.)*''|NULL)\s*,\s*(-?[0-9]+)\s*\)\s*;\s*', ['id', 'ds', 'pid', 'adzone_name', 'request_pv', 'active_ratio', 'effect_pv', 'click_cnt', 'est_revenue', 'create_time'], 's') AS v
  FROM sql_dump WHERE regexp_full_match(line, 'INSERT INTO `slot_monitor`\s*\(\s*`[^`]+`(?:\s*,\s*`[^`]+`){9}\s*\)\s*VALUES\s*\(\s*(-?[0-9]+)\s*,\s*(''(?:[^''\\]|\\.)*''|NULL)\s*,\s*(''(?:[^''\\]|\\.)*''|NULL)\s*,\s*(''(?:[^''\\]|\\.)*''|NULL)\s*,\s*(''(?:[^''\\]|\\.)*''|NULL)\s*,\s*(''(?:[^''\\]|\\.)*''|NULL)\s*,\s*(''(?:[^''\\]|\\.)*''|NULL)\s*,\s*(''(?:[^''\\]|\\.)*''|NULL)\s*,\s*(''(?:[^''\\]|\\.)*''|NULL)\s*,\s*(-?[0-9]+)\s*\)\s*;\s*', 's')),
rows AS (
  SELECT line_no, CAST(v.id AS BIGINT) AS id,
    CASE WHEN v.ds = 'NULL' THEN NULL ELSE replace(regexp_replace(replace(replace(replace(replace(replace(replace(replace(substr(v.ds, 2, length(v.ds) - 2), '\\', chr(1)), '\0', chr(0)), '\b', chr(8)), '\n', chr(10)), '\r', chr(13)), '\t', chr(9)), '\Z', chr(26)), '\\(.)', '\1', 'g'), chr(1), '\') END AS ds,
    CASE WHEN v.pid = 'NULL' THEN NULL ELSE replace(regexp_replace(replace(replace(replace(replace(replace(replace(replace(substr(v.pid, 2, length(v.pid) - 2), '\\', chr(1)), '\0', chr(0)), '\b', chr(8)), '\n', chr(10)), '\r', chr(13)), '\t', chr(9)), '\Z', chr(26)), '\\(.)', '\1', 'g'), chr(1), '\') END AS pid,
    CASE WHEN v.adzone_name = 'NULL' THEN NULL ELSE replace(regexp_replace(replace(replace(replace(replace(replace(replace(replace(substr(v.adzone_name, 2, length(v.adzone_name) - 2), '\\', chr(1)), '\0', chr(0)), '\b', chr(8)), '\n', chr(10)), '\r', chr(13)), '\t', chr(9)), '\Z', chr(26)), '\\(.)', '\1', 'g'), chr(1), '\') END AS adzone_name,
    CASE WHEN v.request_pv = 'NULL' THEN NULL ELSE replace(regexp_replace(replace(replace(replace(replace(replace(replace(replace(substr(v.request_pv, 2, length(v.request_pv) - 2), '\\', chr(1)), '\0', chr(0)), '\b', chr(8)), '\n', chr(10)), '\r', chr(13)), '\t', chr(9)), '\Z', chr(26)), '\\(.)', '\1', 'g'), chr(1), '\') END AS request_pv,
    CASE WHEN v.active_ratio = 'NULL' THEN NULL ELSE replace(regexp_replace(replace(replace(replace(replace(replace(replace(replace(substr(v.active_ratio, 2, length(v.active_ratio) - 2), '\\', chr(1)), '\0', chr(0)), '\b', chr(8)), '\n', chr(10)), '\r', chr(13)), '\t', chr(9)), '\Z', chr(26)), '\\(.)', '\1', 'g'), chr(1), '\') END AS active_ratio,
    CASE WHEN v.effect_pv = 'NULL' THEN NULL ELSE replace(regexp_replace(replace(replace(replace(replace(replace(replace(replace(substr(v.effect_pv, 2, length(v.effect_pv) - 2), '\\', chr(1)), '\0', chr(0)), '\b', chr(8)), '\n', chr(10)), '\r', chr(13)), '\t', chr(9)), '\Z', chr(26)), '\\(.)', '\1', 'g'), chr(1), '\') END AS effect_pv,
    CASE WHEN v.click_cnt = 'NULL' THEN NULL ELSE replace(regexp_replace(replace(replace(replace(replace(replace(replace(replace(substr(v.click_cnt, 2, length(v.click_cnt) - 2), '\\', chr(1)), '\0', chr(0)), '\b', chr(8)), '\n', chr(10)), '\r', chr(13)), '\t', chr(9)), '\Z', chr(26)), '\\(.)', '\1', 'g'), chr(1), '\') END AS click_cnt,
    CASE WHEN v.est_revenue = 'NULL' THEN NULL ELSE replace(regexp_replace(replace(replace(replace(replace(replace(replace(replace(substr(v.est_revenue, 2, length(v.est_revenue) - 2), '\\', chr(1)), '\0', chr(0)), '\b', chr(8)), '\n', chr(10)), '\r', chr(13)), '\t', chr(9)), '\Z', chr(26)), '\\(.)', '\1', 'g'), chr(1), '\') END AS est_revenue,
    CAST(v.create_time AS BIGINT) AS create_time
  FROM m),
v AS (SELECT * FROM rows WHERE regexp_full_match(ds, '[0-9]{8}') AND try_strptime(ds, '%Y%m%d') IS NOT NULL),
g AS (SELECT ds, pid,
   arg_max({'adzone_name': adzone_name, 'request_pv': request_pv, 'active_ratio': active_ratio, 'effect_pv': effect_pv,
            'click_cnt': click_cnt, 'est_revenue': est_revenue, 'ct': create_time}, id) AS t,
   arg_min(create_time, id) AS first_ct
  FROM v GROUP BY ds, pid)
SELECT ds, pid, CAST(strptime(ds, '%Y%m%d') AS DATE) AS day, t.adzone_name, t.request_pv, t.active_ratio, t.effect_pv,
  t.click_cnt, t.est_revenue, to_timestamp(first_ct) AS first_seen, to_timestamp(t.ct) AS last_seen
FROM g
