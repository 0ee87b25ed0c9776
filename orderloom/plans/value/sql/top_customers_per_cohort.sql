-- uses: customer_values
SELECT customer_id, full_name, customer_cohort, worth::DOUBLE AS lifetime_value_usd,
    assumed::DOUBLE AS assumed_fx_value_usd,
    rank() OVER (PARTITION BY customer_cohort ORDER BY worth DESC) AS cohort_rank,
    worth::DOUBLE / sum(worth) OVER (PARTITION BY customer_cohort) AS cohort_share
FROM customer_values WHERE worth > 0 QUALIFY cohort_rank <= 10
