-- Requests without a usable answer and the first later response to the same slot and day that has items.
WITH outcomes AS (WITH r AS (SELECT DISTINCT ON (resp_seq) * FROM api_responses ORDER BY resp_seq),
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
SELECT resp_seq, run_no, pid, request_date, fetched_at, outcome, n_items FROM lab),
good AS (SELECT * FROM outcomes WHERE n_items > 0),
failed AS (SELECT * FROM outcomes
           WHERE outcome IN ('transport_error', 'malformed') OR (outcome = 'not_logged_in' AND n_items = 0)),
pairs AS (SELECT f.resp_seq, g.resp_seq AS good_seq, g.fetched_at AS good_at,
            (g.fetched_at, g.resp_seq) > (f.fetched_at, f.resp_seq) AS later
          FROM failed f JOIN good g USING (pid, request_date)),
found AS (SELECT resp_seq, bool_or(NOT later) AS answered_before,
            arg_min(good_seq, (good_at, good_seq)) FILTER (later) AS recovered_by, min(good_at) FILTER (later) AS recovered_at
          FROM pairs GROUP BY resp_seq)
SELECT f.resp_seq, f.run_no, f.pid, f.request_date, f.outcome, f.fetched_at AS failed_at,
  coalesce(answered_before, false) AS answered_before, recovered_by, recovered_at
FROM failed f LEFT JOIN found USING (resp_seq)
