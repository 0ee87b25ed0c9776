SELECT order_id, count(*) AS record_count FROM raw_orders GROUP BY ALL HAVING record_count > 1
