-- uses: parsed_orders
SELECT status, count(*) AS order_count,
    if(count(total_amount) > 0, count(total_amount) FILTER (NOT is_valid), NULL) AS non_positive_amounts
FROM parsed_orders WHERE NOT from_feed GROUP BY status
