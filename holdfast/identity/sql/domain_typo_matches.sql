-- Every pair is tried. The built-in edit distance counts bytes, so the three kinds of edit are spelled out.
SELECT a AS email_domain, b AS known_domain, account_id, events, tickets
FROM (SELECT email_domain AS a, events, tickets FROM unmatched_domains)
JOIN (SELECT email_domain AS b, account_id FROM known_domains) ON abs(length(a) - length(b)) <= 1
WHERE CASE WHEN levenshtein(a, b) <= 4 THEN list_bool_or([
    a[:i] = b[:i] AND (a[i + 2:] = b[i + 2:] OR a[i + 1:] = b[i + 2:] OR a[i + 2:] = b[i + 1:])
    FOR i IN range(length(a) + 1)
]) END
