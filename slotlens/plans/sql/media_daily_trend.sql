-- Daily revenue per media partner over all history (slot-days once), 7-day sums and day-over-day change.
WITH v AS (SELECT * FROM slot_metrics WHERE regexp_full_match(ds, '[0-9]{8}') AND try_strptime(ds, '%Y%m%d') IS NOT NULL),
l AS (SELECT ds, pid, CAST(strptime(ds, '%Y%m%d') AS DATE) AS day, arg_max({'n': adzone_name, 'r': est_revenue}, id) AS t
      FROM v GROUP BY ds, pid),
x AS (SELECT day,
        CASE WHEN t.n IS NULL THEN '未知' ELSE coalesce((SELECT r.keyword FROM media_rules r WHERE strpos(l.t.n, r.keyword) > 0 ORDER BY r.rule_pos LIMIT 1), '其他') END AS media,
        CASE WHEN regexp_full_match(t.r, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t.r AS DECIMAL(38,6)) END AS rev FROM l),
d AS (SELECT media, day, CAST(coalesce(sum(rev), 0) AS DECIMAL(38,6)) AS revenue FROM x GROUP BY media, day),
span AS (SELECT media, min(day) AS a, max(day) AS b FROM d GROUP BY media),
cal AS (SELECT media, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
s AS (SELECT cal.media, cal.day, coalesce(d.revenue, CAST(0 AS DECIMAL(38,6))) AS revenue FROM cal LEFT JOIN d USING (media, day))
SELECT media, day, revenue,
  CAST(sum(revenue) OVER (PARTITION BY media ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS DECIMAL(38,6)) AS rev_7d,
  CAST(revenue - lag(revenue) OVER (PARTITION BY media ORDER BY day) AS DECIMAL(38,6)) AS prev_change
FROM s
