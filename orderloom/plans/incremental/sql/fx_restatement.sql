-- uses: facts, rates_upsert
SELECT order_id, order_date, f.currency, fx_rate_source AS old_source, usd_amount AS old_usd_amount,
    rate_to_usd AS new_rate, round_even(total_amount * rate_to_usd * 100, 0) / 100 AS new_usd_amount
FROM facts f JOIN rates_upsert r ON r.currency = f.currency AND r.rate_date = f.order_time
WHERE f.currency <> 'USD' AND change <> 'unchanged'
