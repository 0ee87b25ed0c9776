-- uses: parsed_orders
WITH active AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_time) AS start FROM parsed_orders
    WHERE NOT from_feed AND is_valid AND status = 'COMPLETED' AND order_time IS NOT NULL AND customer_id IS NOT NULL
), months AS (
    SELECT start, count(*) AS active_customers, count(*) FILTER (earlier IS NULL) AS new_customers,
        count(*) FILTER (earlier = start - INTERVAL 1 MONTH) AS retained_customers
    FROM (SELECT *, lag(start) OVER (PARTITION BY customer_id ORDER BY start) AS earlier FROM active) GROUP BY start
)
SELECT strftime(m.start, '%Y-%m') AS order_month, m.active_customers, m.new_customers, m.retained_customers,
    m.active_customers - m.new_customers - m.retained_customers AS returning_customers,
    coalesce(p.active_customers, 0) - m.retained_customers AS lapsed_customers
FROM months m LEFT JOIN months p ON p.start = m.start - INTERVAL 1 MONTH
