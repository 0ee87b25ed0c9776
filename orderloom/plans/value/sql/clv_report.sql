-- uses: customer_values
SELECT customer_id, full_name, orders AS total_orders_placed, worth::DOUBLE AS lifetime_value_usd, customer_cohort,
    assumed::DOUBLE AS assumed_fx_value_usd, rank() OVER (ORDER BY worth DESC) AS clv_rank
FROM customer_values
