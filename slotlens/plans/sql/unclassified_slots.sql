-- Slots whose latest name maps to no media partner, with their rows and revenue.
WITH v AS (SELECT *, CAST(strptime(ds, '%Y%m%d') AS DATE) AS day FROM slot_metrics WHERE regexp_full_match(ds, '[0-9]{8}') AND try_strptime(ds, '%Y%m%d') IS NOT NULL),
g AS (SELECT pid, arg_max({'n': adzone_name}, id).n AS latest_name, count(*) AS rows,
             CAST(coalesce(sum(CASE WHEN regexp_full_match(est_revenue, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(est_revenue AS DECIMAL(38,6)) END), 0) AS DECIMAL(38,6)) AS revenue
      FROM v GROUP BY pid),
m AS (SELECT *, CASE WHEN g.latest_name IS NULL THEN '未知' ELSE coalesce((SELECT r.keyword FROM media_rules r WHERE strpos(g.latest_name, r.keyword) > 0 ORDER BY r.rule_pos LIMIT 1), '其他') END AS media FROM g)
SELECT pid, latest_name, media, rows, revenue FROM m WHERE media IN ('其他', '未知')
