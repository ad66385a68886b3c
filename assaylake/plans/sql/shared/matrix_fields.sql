-- Each matrix line, headers included, with its fields, f.
SELECT *, string_split(regexp_replace(line, '^ +|[\pZ\t-\r\x85]+$', '', 'g'), chr(9)) AS f
FROM matrix_lines
