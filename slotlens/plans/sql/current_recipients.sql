-- Per account, the addresses of its latest list not refused, as of 2025-05-01 04:30 UTC.
WITH r AS (WITH e AS (SELECT list_id, account_id, i AS line,
             regexp_replace(string_split(text, chr(10))[i], '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS address
           FROM address_lists, range(1, len(string_split(text, chr(10))) + 1) t(i)),
k AS (SELECT list_id, account_id, address, min(line) AS line FROM e
      WHERE address <> '' AND contains(address, '@') AND contains(address, '.') GROUP BY list_id, account_id, address)
SELECT list_id, account_id, CAST(row_number() OVER (PARTITION BY list_id ORDER BY line) AS INTEGER) AS pos, address FROM k),
ok AS (SELECT a.* FROM address_lists a WHERE a.list_id IN (SELECT list_id FROM r)
       AND a.submitted_at <= TIMESTAMPTZ '2025-05-01 04:30:00+00'),
latest AS (SELECT account_id, arg_max(list_id, (submitted_at, list_id)) AS list_id FROM ok GROUP BY account_id)
SELECT latest.account_id, r.list_id, r.pos, r.address FROM latest JOIN r USING (list_id)
