-- uses: clv_report
SELECT customer_id, lifetime_value_usd, clv_rank FROM clv_report
