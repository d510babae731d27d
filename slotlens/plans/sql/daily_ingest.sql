-- Stored rows and valid landed items merged on (ds, pid), the newest arrival winning.
WITH r AS (SELECT DISTINCT ON (resp_seq) * FROM api_responses ORDER BY resp_seq),
q AS (SELECT *, regexp_replace(body, '("(?:ds|pid|adzoneName|requestPv|activeRatio|effectPv|clickCnt|estRevenue|errorCode)"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false)(\s*[,}\]])', '\1"\2"\3', 'g') AS qb FROM r),
p AS (SELECT *, CASE WHEN qb IS NOT NULL AND json_valid(qb) THEN qb END AS j FROM q),
o AS (SELECT resp_seq, run_no, pid, request_date, fetched_at, error, j,
  CASE WHEN error IS NOT NULL THEN 'transport_error'
       WHEN j IS NULL OR json_type(j) <> 'OBJECT'
         OR coalesce(json_type(j, '$.data.clickMonitorParamList') NOT IN ('ARRAY', 'NULL'), false) THEN 'malformed'
       WHEN coalesce(json_extract_string(j, '$.info.errorCode') = 'user_not_login', false) THEN 'not_logged_in'
       WHEN coalesce(json_type(j, '$.data.clickMonitorParamList') = 'ARRAY' AND json_array_length(j, '$.data.clickMonitorParamList') > 0, false) THEN 'ok'
       ELSE 'empty' END AS outcome
  FROM p),
lab AS (SELECT *, CAST(CASE WHEN outcome IN ('transport_error', 'malformed') THEN 0
                    WHEN json_type(j, '$.data.clickMonitorParamList') = 'ARRAY' THEN json_array_length(j, '$.data.clickMonitorParamList')
                    ELSE 0 END AS INTEGER) AS n_items FROM o), items AS (
  SELECT resp_seq, run_no, CAST(i AS INTEGER) AS item_pos, pid AS request_pid, request_date, fetched_at,
         json_extract(j, '$.data.clickMonitorParamList[' || i || ']') AS it
  FROM lab, range(0, n_items) t(i) WHERE outcome IN ('ok', 'not_logged_in')),
flat AS (
  SELECT resp_seq, run_no, item_pos,
    json_extract_string(it, '$.ds') AS ds, json_extract_string(it, '$.pid') AS pid,
    json_extract_string(it, '$.adzoneName') AS adzone_name, json_extract_string(it, '$.requestPv') AS request_pv,
    json_extract_string(it, '$.activeRatio') AS ratio_raw, json_extract_string(it, '$.effectPv') AS effect_pv,
    json_extract_string(it, '$.clickCnt') AS click_cnt, json_extract_string(it, '$.estRevenue') AS est_revenue,
    request_pid, request_date, fetched_at
  FROM items),
checked AS (
  SELECT *, CASE WHEN pid IS NULL THEN 'null_pid'
     WHEN ds IS NULL OR NOT regexp_full_match(ds, '[0-9]{8}') OR try_strptime(ds, '%Y%m%d') IS NULL THEN 'bad_ds'
     WHEN NOT (ratio_raw IS NULL OR ratio_raw = ''
               OR (regexp_full_match(ratio_raw, '[ \t\n\r\f\x0B]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f\x0B]*')
                   AND isfinite(TRY_CAST(trim(ratio_raw, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE)))) THEN 'bad_ratio'
  END AS reason FROM flat),
incoming AS (
  SELECT ds, pid, adzone_name, request_pv,
    printf('%.2f', CASE WHEN ratio_raw IS NULL OR ratio_raw = '' THEN 0.0
                        ELSE CAST(trim(ratio_raw, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END * 100.0) || '%' AS active_ratio,
    effect_pv, click_cnt, est_revenue, fetched_at AS seen_at, 1 AS src, resp_seq AS k1, item_pos AS k2
  FROM checked WHERE reason IS NULL),
stored AS (
  SELECT ds, pid, adzone_name, request_pv, active_ratio, effect_pv, click_cnt, est_revenue,
    to_timestamp(create_time) AS seen_at, 0 AS src, id AS k1, 0 AS k2 FROM slot_metrics),
v AS (SELECT * FROM stored UNION ALL SELECT * FROM incoming),
ok AS (SELECT * FROM v WHERE regexp_full_match(ds, '[0-9]{8}') AND try_strptime(ds, '%Y%m%d') IS NOT NULL),
g AS (SELECT ds, pid,
   arg_max({'adzone_name': adzone_name, 'request_pv': request_pv, 'active_ratio': active_ratio, 'effect_pv': effect_pv,
            'click_cnt': click_cnt, 'est_revenue': est_revenue, 'seen_at': seen_at}, (src, k1, k2)) AS t,
   arg_min(seen_at, (src, k1, k2)) AS first_seen
  FROM ok GROUP BY ds, pid)
SELECT ds, pid, CAST(strptime(ds, '%Y%m%d') AS DATE) AS day, t.adzone_name, t.request_pv, t.active_ratio, t.effect_pv,
  t.click_cnt, t.est_revenue, first_seen, t.seen_at AS last_seen
FROM g
