-- uses: sales
SELECT today AS order_day,
    count(*) FILTER (s.order_day = today) AS order_count,
    (sum(usd) FILTER (s.order_day = today))::DOUBLE AS revenue_usd,
    (sum(usd) FILTER (s.order_day > today - 7))::DOUBLE AS revenue_7d_usd,
    sum(usd)::DOUBLE AS revenue_28d_usd,
    count(DISTINCT customer_id) AS customers_28d
FROM (SELECT DISTINCT order_day AS today FROM sales) JOIN sales s ON s.order_day BETWEEN today - 27 AND today
GROUP BY today
