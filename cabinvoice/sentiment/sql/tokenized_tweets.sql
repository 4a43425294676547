-- A relation `tweets` with the cleaned form and the tokens of its `text`.
WITH without_urls AS (
    SELECT *,
           regexp_replace(coalesce(text, ''), 'https?://[^\t-\r\x1c-\x1f\x85\p{Z}]+', '', 'g')
               AS cleaned
    FROM tweets
),
without_symbols AS (
    SELECT * REPLACE (
        regexp_replace(cleaned, '[^\p{L}\p{N}_\t-\r\x1c-\x1f\x85\p{Z}]', '', 'g') AS cleaned)
    FROM without_urls
),
trimmed AS (
    SELECT * REPLACE (lower(regexp_replace(
        cleaned, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+\z', '', 'g')) AS cleaned)
    FROM without_symbols
)
SELECT *,
       flatten(list_transform(
           regexp_extract_all(cleaned, '[^\t-\r\x1c-\x1f\x85\p{Z}]+'),
           lambda piece: if(piece IN ('cannot', 'gimme', 'gonna', 'gotta', 'lemme', 'wanna'),
                            [piece[:3], piece[4:]], [piece]))) AS tokens
FROM trimmed
