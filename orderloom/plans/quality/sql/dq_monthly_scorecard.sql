-- uses: order_defects
SELECT strftime(order_time, '%Y-%m') AS order_month, count(*) AS order_count,
    sum(COLUMNS(['missing_id', 'repeated_id', 'unknown_customer'])::INT)::BIGINT AS "\0",
    sum(COLUMNS(['bad_date', 'bad_amount', 'missing_currency', 'missing_rate'])::INT)::BIGINT AS "\0",
    count(*) FILTER (reasons = '') / count(*) AS clean_share
FROM order_defects GROUP BY order_month
