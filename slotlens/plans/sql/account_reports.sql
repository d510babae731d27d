-- Each account's subtotals as of 2025-05-01 over the slots it lists, with its recipients.
WITH win AS (SELECT * FROM (SELECT *, CASE WHEN regexp_full_match(ds, '[0-9]{8}') THEN CAST(try_strptime(ds, '%Y%m%d') AS DATE) END AS day FROM slot_metrics) WHERE day >= DATE '2025-04-01'),
lists AS (SELECT account_id, arg_max(text, (submitted_at, list_id)) AS text FROM slot_lists
          WHERE submitted_at <= TIMESTAMPTZ '2025-05-01 04:30:00+00' GROUP BY account_id),
slots AS (SELECT DISTINCT account_id, pid FROM (SELECT account_id, unnest(string_split(replace(text, chr(13), ''), chr(10))) AS pid FROM lists)
          WHERE NOT regexp_full_match(pid, '\s*')),
x AS (SELECT win.*, slots.account_id FROM win JOIN slots USING (pid)),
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
addresses AS (SELECT account_id, string_agg(address, ', ' ORDER BY pos) AS recipients FROM (WITH r AS (WITH e AS (SELECT list_id, account_id, i AS line,
             regexp_replace(string_split(text, chr(10))[i], '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS address
           FROM address_lists, range(1, len(string_split(text, chr(10))) + 1) t(i)),
k AS (SELECT list_id, account_id, address, min(line) AS line FROM e
      WHERE address <> '' AND contains(address, '@') AND contains(address, '.') GROUP BY list_id, account_id, address)
SELECT list_id, account_id, CAST(row_number() OVER (PARTITION BY list_id ORDER BY line) AS INTEGER) AS pos, address FROM k),
ok AS (SELECT a.* FROM address_lists a WHERE a.list_id IN (SELECT list_id FROM r)
       AND a.submitted_at <= TIMESTAMPTZ '2025-05-01 04:30:00+00'),
latest AS (SELECT account_id, arg_max(list_id, (submitted_at, list_id)) AS list_id FROM ok GROUP BY account_id)
SELECT latest.account_id, r.list_id, r.pos, r.address FROM latest JOIN r USING (list_id)) GROUP BY account_id),
sums AS (SELECT account_id, day, media, count(*) AS rows,
  CAST(trunc(coalesce(sum(num_req), 0)) AS BIGINT) AS requests,
  CASE WHEN count(rate) > 0 THEN CAST(((CAST(sum(rate) * 1000000 AS HUGEINT) * 2 + count(rate) * 10000) // (count(rate) * 20000)) / 100.0 AS DECIMAL(18,2)) END AS rate,
  CAST(trunc(coalesce(sum(num_imp), 0)) AS BIGINT) AS impressions,
  CAST(trunc(coalesce(sum(num_clk), 0)) AS BIGINT) AS clicks,
  CAST(coalesce(sum(num_rev), 0) AS DECIMAL(38,6)) AS revenue
FROM w GROUP BY account_id, day, media)
SELECT account_id, day, media, recipients, rows, requests, rate, impressions, clicks, revenue
FROM sums LEFT JOIN addresses USING (account_id)
