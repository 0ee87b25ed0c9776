-- uses: merged_customers, fct_orders_upsert, clv_report
WITH totals AS (
    SELECT customer_id, full_name, count(origin) AS total_orders_placed,
        coalesce(sum(usd), 0)::DOUBLE AS lifetime_value_usd, strftime(signup_time, '%Y-%m') AS customer_cohort,
        coalesce(sum(usd) FILTER (fx_rate_source = 'assumed_usd'), 0)::DOUBLE AS assumed_fx_value_usd
    FROM merged_customers
    LEFT JOIN (SELECT *, if(status = 'COMPLETED', usd_amount::DECIMAL(18, 2), 0) AS usd FROM fct_orders_upsert)
        USING (customer_id)
    GROUP BY ALL
)
SELECT t.*, rank() OVER (ORDER BY t.lifetime_value_usd DESC) AS clv_rank,
    p.lifetime_value_usd AS previous_value_usd, p.clv_rank AS previous_rank
FROM totals t LEFT JOIN clv_report p ON p.customer_id IS NOT DISTINCT FROM t.customer_id
