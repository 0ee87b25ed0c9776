-- uses: facts
SELECT grouping(order_month, currency, status)::BIGINT AS grouping_level, order_month, currency, status,
    count(*) AS order_count, count(DISTINCT customer_id) AS customer_count, sum(usd)::DOUBLE AS usd_total,
    coalesce(sum(usd) FILTER (fx_rate_source = 'assumed_usd'), 0)::DOUBLE AS assumed_usd_total
FROM (SELECT *, strftime(order_time, '%Y-%m') AS order_month FROM facts)
GROUP BY CUBE (order_month, currency, status) HAVING order_count > 0
