-- Per slot: first and last day, days and rows, latest name and its media partner.
WITH v AS (SELECT *, CAST(strptime(ds, '%Y%m%d') AS DATE) AS day FROM slot_metrics WHERE regexp_full_match(ds, '[0-9]{8}') AND try_strptime(ds, '%Y%m%d') IS NOT NULL),
g AS (SELECT pid, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS days, count(*) AS rows,
             arg_max({'n': adzone_name}, id).n AS latest_name FROM v GROUP BY pid)
SELECT pid, first_day, last_day, days, rows, latest_name, CASE WHEN g.latest_name IS NULL THEN '未知' ELSE coalesce((SELECT r.keyword FROM media_rules r WHERE strpos(g.latest_name, r.keyword) > 0 ORDER BY r.rule_pos LIMIT 1), '其他') END AS media FROM g
