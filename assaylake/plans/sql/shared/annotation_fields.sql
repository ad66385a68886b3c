-- Each annotation line with its fields, f.
SELECT *, string_split(regexp_replace(line, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), ',') AS f
FROM annotation_lines
WHERE line_no > 1
