-- uses: facts
SELECT order_id, order_date, currency, total_amount FROM facts
WHERE fx_rate_source = 'assumed_usd' AND currency IS NOT NULL
