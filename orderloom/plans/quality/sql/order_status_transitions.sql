WITH steps AS (
    SELECT lag(status) OVER versions AS from_status, status AS to_status,
        date_diff('microsecond', lag(changed_at) OVER versions, changed_at) / 3.6e9 AS taken
    FROM order_feed WHERE order_id IS NOT NULL
    WINDOW versions AS (PARTITION BY order_id ORDER BY changed_at, feed_seq)
)
SELECT from_status, to_status, count(*) AS transitions, avg(taken) AS mean_hours, max(taken) AS max_hours
FROM steps WHERE taken IS NOT NULL AND from_status IS DISTINCT FROM to_status GROUP BY ALL
