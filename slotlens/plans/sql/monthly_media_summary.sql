-- Calendar-month totals per media partner over collapsed slot-days.
WITH v AS (SELECT *, CAST(strptime(ds, '%Y%m%d') AS DATE) AS day FROM slot_metrics WHERE regexp_full_match(ds, '[0-9]{8}') AND try_strptime(ds, '%Y%m%d') IS NOT NULL),
l AS (SELECT ds, pid, day, max(id) AS id,
             arg_max({'adzone_name': adzone_name, 'request_pv': request_pv, 'active_ratio': active_ratio,
                      'effect_pv': effect_pv, 'click_cnt': click_cnt, 'est_revenue': est_revenue}, id) AS t
      FROM v GROUP BY ds, pid, day),
x AS (SELECT pid, date_trunc('month', day) AS month, t.adzone_name AS n,
        CASE WHEN regexp_full_match(t.request_pv, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t.request_pv AS DECIMAL(38,18)) END AS num_req,
        CASE WHEN contains(t.active_ratio, '%') AND regexp_full_match(replace(t.active_ratio, '%', ''), '[0-9]+\.?[0-9]*|\.[0-9]+')
             THEN TRY_CAST(replace(t.active_ratio, '%', '') AS DECIMAL(20,6)) END AS rate,
        CASE WHEN regexp_full_match(t.effect_pv, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t.effect_pv AS DECIMAL(38,18)) END AS num_imp,
        CASE WHEN regexp_full_match(t.click_cnt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t.click_cnt AS DECIMAL(38,18)) END AS num_clk,
        CASE WHEN regexp_full_match(t.est_revenue, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t.est_revenue AS DECIMAL(38,6)) END AS num_rev
      FROM l),
w AS (SELECT *, CASE WHEN x.n IS NULL THEN '未知' ELSE coalesce((SELECT r.keyword FROM media_rules r WHERE strpos(x.n, r.keyword) > 0 ORDER BY r.rule_pos LIMIT 1), '其他') END AS media FROM x)
SELECT CAST(month AS DATE) AS month, media, count(DISTINCT pid) AS slots, count(*) AS slot_days,
  CAST(trunc(coalesce(sum(num_req), 0)) AS BIGINT) AS requests,
  CASE WHEN count(rate) > 0 THEN CAST(((CAST(sum(rate) * 1000000 AS HUGEINT) * 2 + count(rate) * 10000) // (count(rate) * 20000)) / 100.0 AS DECIMAL(18,2)) END AS rate,
  CAST(trunc(coalesce(sum(num_imp), 0)) AS BIGINT) AS impressions,
  CAST(trunc(coalesce(sum(num_clk), 0)) AS BIGINT) AS clicks,
  CAST(coalesce(sum(num_rev), 0) AS DECIMAL(38,6)) AS revenue
FROM w GROUP BY month, media
