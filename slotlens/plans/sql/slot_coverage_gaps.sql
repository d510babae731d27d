-- Listed slots with no stored row for a day of the 30 days before 2025-05-01.
WITH latest AS (SELECT account_id, arg_max(list_id, (submitted_at, list_id)) AS list_id FROM slot_lists
                WHERE submitted_at <= TIMESTAMPTZ '2025-04-30 16:00:00+00' GROUP BY account_id),
lines AS (SELECT DISTINCT latest.account_id, unnest(string_split(replace(s.text, chr(13), ''), chr(10))) AS pid
          FROM slot_lists s JOIN latest USING (list_id)),
listed AS (SELECT * FROM lines WHERE pid <> ''),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-04-01', DATE '2025-05-01', INTERVAL 1 DAY) t(d))
SELECT account_id, pid, day FROM listed, days
WHERE NOT EXISTS (SELECT 1 FROM slot_metrics m WHERE m.pid = listed.pid AND m.ds = strftime(days.day, '%Y%m%d'))
