SELECT row_id,
       lower(regexp_replace(
           text, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+\z', '', 'g')) AS text
FROM gold
