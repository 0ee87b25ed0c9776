-- uses: facts
SELECT customer_id, count(*) AS total_orders_placed,
    coalesce(sum(usd) FILTER (status = 'COMPLETED'), 0)::DOUBLE AS lifetime_value_usd,
    coalesce(sum(usd) FILTER (status = 'COMPLETED' AND fx_rate_source = 'assumed_usd'), 0)::DOUBLE
        AS assumed_fx_value_usd
FROM facts GROUP BY ALL
