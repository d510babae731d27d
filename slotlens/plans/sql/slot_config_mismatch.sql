-- Slots stored but listed by no account's latest list, and listed slots never stored.
WITH latest AS (SELECT account_id, arg_max(list_id, (submitted_at, list_id)) AS list_id FROM slot_lists GROUP BY account_id),
lines AS (SELECT DISTINCT unnest(string_split(replace(s.text, chr(13), ''), chr(10))) AS pid
          FROM slot_lists s JOIN latest USING (list_id)),
listed AS (SELECT pid FROM lines WHERE pid <> ''),
stored AS (SELECT DISTINCT pid FROM slot_metrics)
SELECT pid, 'unlisted' AS side FROM stored WHERE pid NOT IN (SELECT pid FROM listed)
UNION ALL
SELECT pid, 'never_stored' FROM listed WHERE pid NOT IN (SELECT pid FROM stored)
