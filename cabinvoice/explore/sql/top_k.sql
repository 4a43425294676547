SELECT worker_id, count FROM (${order_by}) WHERE position <= 10 ORDER BY position
