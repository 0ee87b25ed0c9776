-- uses: parsed_orders
WITH days AS (
    SELECT DISTINCT customer_id, order_time::DATE AS day FROM parsed_orders
    WHERE is_valid AND NOT from_feed AND status = 'COMPLETED' AND customer_id IS NOT NULL AND day <> '1970-01-01'
), customers AS (
    SELECT day, lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS next_day, max(day) OVER () AS last_day
    FROM days QUALIFY day = min(day) OVER (PARTITION BY customer_id)
), steps AS (
    SELECT first_month, wait_days, (sum(count(*)) OVER (PARTITION BY first_month ORDER BY wait_days DESC))::BIGINT AS at_risk,
        count(next_day) AS repeaters, count(*) - count(next_day) AS censored
    FROM (SELECT strftime(day, '%Y-%m') AS first_month, coalesce(next_day, last_day) - day AS wait_days, next_day FROM customers)
    GROUP BY 1, 2
)
SELECT *, product(1 - repeaters / at_risk) OVER (PARTITION BY first_month ORDER BY wait_days) AS waiting_share FROM steps
