-- Per day and media partner over the window as of 2025-05-01, every stored row counted.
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
  CASE WHEN regexp_full_match(est_revenue, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(est_revenue AS DECIMAL(38,6)) END AS num_rev FROM x)
SELECT day, media, count(*) AS rows,
  CAST(trunc(coalesce(sum(num_req), 0)) AS BIGINT) AS requests,
  CASE WHEN count(rate) > 0 THEN CAST(((CAST(sum(rate) * 1000000 AS HUGEINT) * 2 + count(rate) * 10000) // (count(rate) * 20000)) / 100.0 AS DECIMAL(18,2)) END AS rate,
  CAST(trunc(coalesce(sum(num_imp), 0)) AS BIGINT) AS impressions,
  CAST(trunc(coalesce(sum(num_clk), 0)) AS BIGINT) AS clicks,
  CAST(coalesce(sum(num_rev), 0) AS DECIMAL(38,6)) AS revenue
FROM w GROUP BY day, media
