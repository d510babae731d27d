-- Display width of each report column for the detail and summary sheets, as of 2025-05-01.
WITH win AS (SELECT * FROM (SELECT *, CASE WHEN regexp_full_match(ds, '[0-9]{8}') THEN CAST(try_strptime(ds, '%Y%m%d') AS DATE) END AS day FROM slot_metrics) WHERE day >= DATE '2025-04-01'),
x AS (SELECT * FROM win),
w AS (SELECT *,
  CASE WHEN adzone_name IS NULL THEN '未知'
       ELSE coalesce((SELECT r.keyword FROM media_rules r WHERE strpos(x.adzone_name, r.keyword) > 0
                      ORDER BY r.rule_pos LIMIT 1), '其他') END AS media,
  CASE WHEN regexp_full_match(request_pv, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(request_pv AS DECIMAL(38,18)) END AS num_req,
  CASE WHEN contains(active_ratio, '%') AND regexp_full_match(replace(active_ratio, '%', ''), '[0-9]+\.?[0-9]*|\.[0-9]+')
       THEN TRY_CAST(replace(active_ratio, '%', '') AS DECIMAL(20,6)) END AS rate,
  CASE WHEN regexp_full_match(effect_pv, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(effect_pv AS DECIMAL(38,18)) END AS num_imp,
  CASE WHEN regexp_full_match(click_cnt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(click_cnt AS DECIMAL(38,18)) END AS num_clk,
  CASE WHEN regexp_full_match(est_revenue, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(est_revenue AS DECIMAL(38,6)) END AS num_rev FROM x),
s AS (SELECT day, media, count(*) AS rows,
  CAST(trunc(coalesce(sum(num_req), 0)) AS BIGINT) AS requests,
  CASE WHEN count(rate) > 0 THEN CAST(((CAST(sum(rate) * 1000000 AS HUGEINT) * 2 + count(rate) * 10000) // (count(rate) * 20000)) / 100.0 AS DECIMAL(18,2)) END AS rate,
  CAST(trunc(coalesce(sum(num_imp), 0)) AS BIGINT) AS impressions,
  CAST(trunc(coalesce(sum(num_clk), 0)) AS BIGINT) AS clicks,
  CAST(coalesce(sum(num_rev), 0) AS DECIMAL(38,6)) AS revenue, min(id) AS first_id FROM w GROUP BY day, media),
q AS (SELECT *, min(first_id) OVER (PARTITION BY day) AS day_first FROM s),
p AS (SELECT *, dense_rank() OVER (ORDER BY day_first) AS day_pos,
             row_number() OVER (PARTITION BY day ORDER BY first_id) AS media_pos FROM q),
lines AS (
  SELECT day_pos, media_pos, 0 AS kind, id AS k, 'detail' AS row_kind, strftime(w.day, '%Y/%m/%d') AS report_date,
         w.pid, w.adzone_name, w.request_pv, w.active_ratio, w.effect_pv, w.click_cnt, w.est_revenue
  FROM w JOIN p USING (day, media)
  UNION ALL
  SELECT day_pos, media_pos, 1, 0, 'subtotal', strftime(day, '%Y/%m/%d'), '统计总数', media,
         CAST(requests AS VARCHAR),
         CASE WHEN rate IS NULL THEN 'nan%' ELSE CAST(rate AS VARCHAR) || '%' END,
         CAST(impressions AS VARCHAR), CAST(clicks AS VARCHAR),
         CASE WHEN ends_with(rtrim(CAST(revenue AS VARCHAR), '0'), '.') THEN rtrim(CAST(revenue AS VARCHAR), '0') || '0'
              ELSE rtrim(CAST(revenue AS VARCHAR), '0') END
  FROM p
  UNION ALL
  SELECT DISTINCT day_pos, 1000000, 2, 0, 'separator', '', '', '', '', '', '', '', '' FROM p
)
SELECT 'detail' AS sheet, CAST(1 AS INTEGER) AS col_pos, 'report_date' AS column_name, CAST(greatest(least(coalesce(max(length(report_date)), 0) + 2, 50), 12) AS INTEGER) AS width FROM lines
UNION ALL
SELECT 'detail' AS sheet, 2 AS col_pos, 'pid' AS column_name, CAST(greatest(least(coalesce(max(length(pid)), 0) + 2, 50), 25) AS INTEGER) AS width FROM lines
UNION ALL
SELECT 'detail' AS sheet, 3 AS col_pos, 'adzone_name' AS column_name, CAST(greatest(least(coalesce(max(length(adzone_name)), 0) + 2, 50), 30) AS INTEGER) AS width FROM lines
UNION ALL
SELECT 'detail' AS sheet, 4 AS col_pos, 'request_pv' AS column_name, CAST(greatest(least(coalesce(max(length(request_pv)), 0) + 2, 50), 15) AS INTEGER) AS width FROM lines
UNION ALL
SELECT 'detail' AS sheet, 5 AS col_pos, 'active_ratio' AS column_name, CAST(greatest(least(coalesce(max(length(active_ratio)), 0) + 2, 50), 25) AS INTEGER) AS width FROM lines
UNION ALL
SELECT 'detail' AS sheet, 6 AS col_pos, 'effect_pv' AS column_name, CAST(greatest(least(coalesce(max(length(effect_pv)), 0) + 2, 50), 15) AS INTEGER) AS width FROM lines
UNION ALL
SELECT 'detail' AS sheet, 7 AS col_pos, 'click_cnt' AS column_name, CAST(greatest(least(coalesce(max(length(click_cnt)), 0) + 2, 50), 15) AS INTEGER) AS width FROM lines
UNION ALL
SELECT 'detail' AS sheet, 8 AS col_pos, 'est_revenue' AS column_name, CAST(greatest(least(coalesce(max(length(est_revenue)), 0) + 2, 50), 15) AS INTEGER) AS width FROM lines
UNION ALL
SELECT 'summary' AS sheet, 1 AS col_pos, 'report_date' AS column_name, CAST(greatest(least(coalesce(max(length(report_date)), 0) + 2, 50), 12) AS INTEGER) AS width FROM lines WHERE row_kind = 'subtotal' HAVING count(*) > 0
UNION ALL
SELECT 'summary' AS sheet, 2 AS col_pos, 'pid' AS column_name, CAST(greatest(least(coalesce(max(length(pid)), 0) + 2, 50), 25) AS INTEGER) AS width FROM lines WHERE row_kind = 'subtotal' HAVING count(*) > 0
UNION ALL
SELECT 'summary' AS sheet, 3 AS col_pos, 'adzone_name' AS column_name, CAST(greatest(least(coalesce(max(length(adzone_name)), 0) + 2, 50), 30) AS INTEGER) AS width FROM lines WHERE row_kind = 'subtotal' HAVING count(*) > 0
UNION ALL
SELECT 'summary' AS sheet, 4 AS col_pos, 'request_pv' AS column_name, CAST(greatest(least(coalesce(max(length(request_pv)), 0) + 2, 50), 15) AS INTEGER) AS width FROM lines WHERE row_kind = 'subtotal' HAVING count(*) > 0
UNION ALL
SELECT 'summary' AS sheet, 5 AS col_pos, 'active_ratio' AS column_name, CAST(greatest(least(coalesce(max(length(active_ratio)), 0) + 2, 50), 25) AS INTEGER) AS width FROM lines WHERE row_kind = 'subtotal' HAVING count(*) > 0
UNION ALL
SELECT 'summary' AS sheet, 6 AS col_pos, 'effect_pv' AS column_name, CAST(greatest(least(coalesce(max(length(effect_pv)), 0) + 2, 50), 15) AS INTEGER) AS width FROM lines WHERE row_kind = 'subtotal' HAVING count(*) > 0
UNION ALL
SELECT 'summary' AS sheet, 7 AS col_pos, 'click_cnt' AS column_name, CAST(greatest(least(coalesce(max(length(click_cnt)), 0) + 2, 50), 15) AS INTEGER) AS width FROM lines WHERE row_kind = 'subtotal' HAVING count(*) > 0
UNION ALL
SELECT 'summary' AS sheet, 8 AS col_pos, 'est_revenue' AS column_name, CAST(greatest(least(coalesce(max(length(est_revenue)), 0) + 2, 50), 15) AS INTEGER) AS width FROM lines WHERE row_kind = 'subtotal' HAVING count(*) > 0
