-- uses: sales
WITH buyers AS (
    SELECT customer_id, DATE '2025-01-01' - max(order_day) AS recency_days, count(*) AS frequency,
        sum(usd)::DOUBLE AS monetary_usd
    FROM sales SEMI JOIN raw_customers USING (customer_id) WHERE order_day < DATE '2025-01-01' GROUP BY customer_id
)
SELECT *,
    1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS r_score,
    1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS f_score,
    1 + 5 * (rank() OVER (ORDER BY monetary_usd) - 1) // count(*) OVER () AS m_score
FROM buyers
