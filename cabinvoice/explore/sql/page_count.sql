SELECT ceil(count(*) / 20)::BIGINT AS total_pages FROM gold
