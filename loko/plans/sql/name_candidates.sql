-- Normal form of every spelling, canonical name and 'General' per kind, with the smallest canonical.
WITH every AS (
    SELECT kind, alias AS text, canonical FROM aliases
    UNION ALL SELECT kind, canonical, canonical FROM aliases
    UNION ALL SELECT 'location', 'General', 'General'
)
SELECT kind, lower(regexp_replace(strip_accents(text), '[\sʻ''’‘\-_.]', '', 'g')) AS key, min(canonical) AS canonical
FROM every GROUP BY ALL
