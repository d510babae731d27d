-- Slots added to or removed from each account's list at every submission.
WITH l AS (SELECT list_id, account_id, lag(list_id) OVER (PARTITION BY account_id ORDER BY submitted_at, list_id) AS prev_id FROM slot_lists),
p AS (SELECT DISTINCT list_id, unnest(string_split(replace(text, chr(13), ''), chr(10))) AS pid FROM slot_lists),
q AS (SELECT * FROM p WHERE pid <> '')
SELECT l.account_id, l.list_id, q.pid, 'added' AS change FROM l JOIN q ON q.list_id = l.list_id
WHERE NOT EXISTS (SELECT 1 FROM q q2 WHERE q2.list_id = l.prev_id AND q2.pid = q.pid)
UNION ALL
SELECT l.account_id, l.list_id, q.pid, 'removed' FROM l JOIN q ON q.list_id = l.prev_id
WHERE NOT EXISTS (SELECT 1 FROM q q2 WHERE q2.list_id = l.list_id AND q2.pid = q.pid)
