-- uses: newest_records, sales
WITH members AS (
    SELECT customer_id, signup_time, strftime(signup_time, '%Y-%m') AS customer_cohort,
        count(*) OVER (PARTITION BY customer_cohort) AS cohort_size
    FROM newest_records WHERE customer_id IS NOT NULL AND signup_time IS NOT NULL
), cells AS (
    SELECT customer_cohort, date_diff('month', signup_time, order_time) AS month_offset, cohort_size,
        count(DISTINCT customer_id) AS active_customers, sum(usd) AS revenue
    FROM members JOIN sales USING (customer_id) WHERE month_offset >= 0 GROUP BY ALL
)
SELECT * EXCLUDE (revenue), active_customers / cohort_size AS retention, revenue::DOUBLE AS revenue_usd,
    (sum(revenue) OVER (PARTITION BY customer_cohort ORDER BY month_offset))::DOUBLE / cohort_size
        AS cumulative_value_usd
FROM cells
