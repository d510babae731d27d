-- Dump lines that start an INSERT but are not one complete ten-value row.
SELECT line_no, line, CAST(length(line) AS INTEGER) AS length FROM sql_dump
WHERE starts_with(line, 'INSERT INTO') AND NOT regexp_full_match(line,
  'INSERT INTO `slot_monitor`\s*\(\s*`[^`]+`(?:\s*,\s*`[^`]+`){9}\s*\)\s*VALUES\s*\(\s*(-?[0-9]+)\s*,\s*(''(?:[^''\\]|\\.)*''|NULL)\s*,\s*(''(?:[^''\\]|\\.)*''|NULL)\s*,\s*(''(?:[^''\\]|\\.)*''|NULL)\s*,\s*(''(?:[^''\\]|\\.)*''|NULL)\s*,\s*(''(?:[^''\\]|\\.)*''|NULL)\s*,\s*(''(?:[^''\\]|\\.)*''|NULL)\s*,\s*(''(?:[^''\\]|\\.)*''|NULL)\s*,\s*(''(?:[^''\\]|\\.)*''|NULL)\s*,\s*(-?[0-9]+)\s*\)\s*;\s*', 's')
