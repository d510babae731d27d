-- Each media partner's share of the day's window revenue as of 2025-05-01, slot-days once.
WITH v AS (SELECT *, CAST(strptime(ds, '%Y%m%d') AS DATE) AS day FROM slot_metrics
           WHERE regexp_full_match(ds, '[0-9]{8}') AND try_strptime(ds, '%Y%m%d') IS NOT NULL AND CAST(strptime(ds, '%Y%m%d') AS DATE) >= DATE '2025-04-01'),
l AS (SELECT ds, pid, day, arg_max({'n': adzone_name, 'r': est_revenue}, id) AS t FROM v GROUP BY ds, pid, day),
x AS (SELECT day,
        CASE WHEN t.n IS NULL THEN '未知' ELSE coalesce((SELECT r.keyword FROM media_rules r WHERE strpos(l.t.n, r.keyword) > 0 ORDER BY r.rule_pos LIMIT 1), '其他') END AS media,
        CASE WHEN regexp_full_match(t.r, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t.r AS DECIMAL(38,6)) END AS rev FROM l),
s AS (SELECT day, media, CAST(coalesce(sum(rev), 0) AS DECIMAL(38,6)) AS revenue FROM x GROUP BY day, media)
SELECT day, media, revenue,
  CASE WHEN sum(revenue) OVER (PARTITION BY day) <> 0 THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY day) AS DOUBLE) END AS share
FROM s
