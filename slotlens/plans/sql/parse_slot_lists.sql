-- Each submitted slot list as its ordered lines.
SELECT list_id, account_id, CAST(i - 1 AS INTEGER) AS pos, parts[i] AS pid
FROM (SELECT list_id, account_id, string_split(replace(text, chr(13), ''), chr(10)) AS parts FROM slot_lists) s,
     range(1, len(parts) + 1) t(i)
