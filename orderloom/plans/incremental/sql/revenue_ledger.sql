-- uses: converted_orders
WITH states AS (
    SELECT feed_seq, changed_at, order_id, customer_id, strftime(order_time, '%Y-%m') AS order_month,
        if(is_valid AND status = 'COMPLETED', usd, 0) AS revenue,
        count(feed_seq) OVER (PARTITION BY order_id ORDER BY changed_at NULLS FIRST, feed_seq) AS step
    FROM converted_orders WHERE order_id IS NOT NULL OR NOT from_feed
), entries AS (
    SELECT c.feed_seq, c.changed_at, c.order_id, s.customer_id, s.order_month,
        sum(if(s.step = c.step, s.revenue, -s.revenue)) AS change
    FROM states c JOIN states s ON s.order_id = c.order_id AND s.step BETWEEN c.step - 1 AND c.step
    WHERE c.step > 0 GROUP BY ALL HAVING change <> 0
)
SELECT * EXCLUDE (change), change::DOUBLE AS change_usd, (
    sum(change) OVER (PARTITION BY order_month ORDER BY changed_at, feed_seq)
    + (SELECT coalesce(sum(revenue), 0) FROM states s WHERE step = 0 AND s.order_month IS NOT DISTINCT FROM e.order_month)
)::DOUBLE AS month_revenue_usd
FROM entries e
