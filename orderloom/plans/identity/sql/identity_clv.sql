-- uses: customer_identity_clusters, customer_values
SELECT cluster_id, count(*) AS account_count, sum(orders)::BIGINT AS total_orders_placed,
    sum(worth)::DOUBLE AS lifetime_value_usd, sum(assumed)::DOUBLE AS assumed_fx_value_usd,
    min(customer_cohort) AS first_cohort, rank() OVER (ORDER BY sum(worth) DESC) AS clv_rank
FROM customer_identity_clusters JOIN customer_values USING (customer_id) GROUP BY cluster_id
