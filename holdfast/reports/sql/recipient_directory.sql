SELECT DISTINCT ON (sides[1]) sides[1] AS cs_owner, sides[2] AS email, line_no
FROM (
    SELECT line_no, [
        regexp_replace(side, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
        FOR side IN [left(line_text, cut - 1), substr(line_text, cut + 1)]
    ] AS sides
    FROM (SELECT *, instr(line_text, '=') AS cut FROM recipient_lines)
    WHERE cut > 0
)
ORDER BY line_no DESC
