SELECT row_id, regexp_replace(text, '[^\p{L}\p{N}_\t-\r\x1c-\x1f\x85\p{Z}]', '', 'g') AS text
FROM gold
