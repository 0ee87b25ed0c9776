-- uses: customer_values
SELECT customer_id, worth::DOUBLE AS lifetime_value_usd, through::DOUBLE / nullif(total, 0) AS cumulative_share,
    CASE WHEN through - tied < 0.80 * total THEN 'A' WHEN through - tied < 0.95 * total THEN 'B' ELSE 'C' END
        AS value_class
FROM (
    SELECT *, sum(worth) OVER (ORDER BY worth DESC) AS through, sum(worth) OVER (PARTITION BY worth) AS tied,
        sum(worth) OVER () AS total
    FROM customer_values
)
