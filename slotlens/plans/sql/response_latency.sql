-- Seconds from each run's start to its last landed response.
WITH r AS (SELECT run_no, count(DISTINCT resp_seq) AS responses, max(fetched_at) AS last_fetched_at FROM api_responses GROUP BY run_no),
s AS (SELECT f.*, coalesce(r.responses, 0) AS responses, r.last_fetched_at,
        (epoch_us(r.last_fetched_at) - epoch_us(f.started_at)) / 1e6 AS seconds FROM fetch_runs f LEFT JOIN r USING (run_no))
SELECT run_no, account_id, started_at, CAST(make_timestamp(epoch_us(started_at) + 8 * 3600000000) AS DATE) AS run_day, responses,
  last_fetched_at, seconds, seconds / nullif(responses, 0) AS seconds_per_response
FROM s
