SELECT * FROM raw_orders WHERE total_amount > 0 AND NOT isnan(total_amount)
