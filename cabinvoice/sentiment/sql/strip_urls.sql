SELECT row_id, regexp_replace(text, 'https?://[^\t-\r\x1c-\x1f\x85\p{Z}]+', '', 'g') AS text
FROM gold
