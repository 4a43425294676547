SELECT file_id, file_name,
       CASE WHEN starts_with(hex(content), 'EFBBBF') THEN 'utf-8-sig'
            WHEN starts_with(hex(content), 'FFFE') THEN 'utf-16le'
            WHEN starts_with(hex(content), 'FEFF') THEN 'utf-16be'
            WHEN try(decode(content)) IS NOT NULL THEN 'utf-8'
            ELSE 'windows-1252' END AS encoding
FROM feedback_files
