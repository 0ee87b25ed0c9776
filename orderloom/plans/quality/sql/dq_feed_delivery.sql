WITH arrivals AS (
    SELECT 'customer_feed' AS feed_name, feed_seq, changed_at FROM customer_feed
    UNION ALL SELECT 'order_feed', feed_seq, changed_at FROM order_feed
    UNION ALL SELECT 'rate_feed', feed_seq, changed_at FROM rate_feed
), delays AS (
    SELECT feed_name,
        date_diff('microsecond', changed_at, max(changed_at) OVER (PARTITION BY feed_name ORDER BY feed_seq)) / 3.6e9
            AS delay
    FROM arrivals
)
SELECT feed_name, count(*) AS row_count, count(*) FILTER (delay > 0) AS late_rows,
    count(*) FILTER (delay > 24) AS late_over_a_day,
    avg(delay) FILTER (delay > 0) AS mean_delay_hours, max(delay) FILTER (delay > 0) AS max_delay_hours
FROM delays GROUP BY ALL
