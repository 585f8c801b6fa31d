-- Each raw text other than an id in its cleaned forms: as a name, as a label, and as an address with a domain.
SELECT
    raw,
    lower(trim(raw, ' ')) AS folded,
    CASE WHEN folded NOT IN (FROM junk_words) THEN trim(raw, ' ') END AS as_name,
    CASE WHEN folded NOT IN (FROM junk_words) THEN array_to_string(
        [upper(piece[1]) || piece[2:] FOR piece IN regexp_extract_all(folded, '[\pL\p{Nd}]+|[^\pL\p{Nd}]+')], '')
    END AS as_label,
    split_part(folded, '@', 2) AS raw_domain,
    CASE WHEN raw_domain NOT IN (FROM junk_words) THEN raw_domain END AS as_domain
FROM (SELECT DISTINCT raw FROM raw_texts WHERE raw IS NOT NULL AND NOT ends_with(column_name, '_id'))
