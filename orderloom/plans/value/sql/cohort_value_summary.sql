-- uses: customer_values
SELECT customer_cohort, count(*) AS customer_count, count(*) FILTER (worth > 0) AS buyer_count,
    sum(orders)::BIGINT AS order_count, sum(worth)::DOUBLE AS total_value_usd,
    sum(assumed)::DOUBLE AS assumed_fx_value_usd, avg(worth)::DOUBLE AS mean_value_usd,
    median(worth::DOUBLE) AS median_value_usd
FROM customer_values GROUP BY ALL
