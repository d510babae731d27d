-- The five slots with the most window revenue per media partner, as of 2025-05-01.
WITH v AS (SELECT *, CAST(strptime(ds, '%Y%m%d') AS DATE) AS day FROM slot_metrics
           WHERE regexp_full_match(ds, '[0-9]{8}') AND try_strptime(ds, '%Y%m%d') IS NOT NULL AND CAST(strptime(ds, '%Y%m%d') AS DATE) >= DATE '2025-04-01'),
l AS (SELECT ds, pid, max(id) AS id, arg_max({'n': adzone_name, 'r': est_revenue}, id) AS t FROM v GROUP BY ds, pid),
x AS (SELECT pid, id, CASE WHEN l.t.n IS NULL THEN '未知' ELSE coalesce((SELECT r.keyword FROM media_rules r WHERE strpos(l.t.n, r.keyword) > 0 ORDER BY r.rule_pos LIMIT 1), '其他') END AS media,
             CASE WHEN regexp_full_match(t.r, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t.r AS DECIMAL(38,6)) END AS rev FROM l),
s AS (SELECT pid, arg_max(media, id) AS media, CAST(coalesce(sum(rev), 0) AS DECIMAL(38,6)) AS revenue FROM x GROUP BY pid),
r AS (SELECT media, CAST(row_number() OVER (PARTITION BY media ORDER BY revenue DESC, pid) AS INTEGER) AS rank, pid, revenue FROM s)
SELECT media, rank, pid, revenue FROM r WHERE rank <= 5
