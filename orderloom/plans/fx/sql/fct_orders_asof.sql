-- uses: facts, rates_prepare
SELECT order_id, customer_id, order_date, total_amount, f.currency, status,
    coalesce(rate_to_usd, 1) AS exchange_rate,
    round_even(total_amount * coalesce(rate_to_usd, 1) * 100, 0) / 100 AS usd_amount,
    if(rate_date < order_time, 'as_of', f.fx_rate_source) AS fx_rate_source, rate_date
FROM facts f ASOF LEFT JOIN (SELECT * FROM rates_prepare WHERE currency <> 'USD') r
    ON f.currency = r.currency AND f.order_time >= r.rate_date
