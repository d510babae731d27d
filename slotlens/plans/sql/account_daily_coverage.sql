-- Per account and requested day: responses by outcome and slots with data.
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
                    ELSE 0 END AS INTEGER) AS n_items FROM o)
SELECT f.account_id, CAST(try_strptime(lab.request_date, '%Y-%m-%d') AS DATE) AS request_day, count(*) AS responses,
   count(*) FILTER (WHERE outcome = 'ok') AS n_ok, count(*) FILTER (WHERE outcome = 'empty') AS n_empty,
   count(*) FILTER (WHERE outcome = 'not_logged_in') AS n_not_logged_in,
   count(*) FILTER (WHERE outcome = 'malformed') AS n_malformed,
   count(*) FILTER (WHERE outcome = 'transport_error') AS n_transport_error,
   count(DISTINCT lab.pid) FILTER (WHERE outcome = 'ok') AS slots_ok
FROM lab JOIN fetch_runs f USING (run_no)
GROUP BY f.account_id, request_day
