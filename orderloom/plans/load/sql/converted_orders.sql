-- All orders, raw and from the feed, converted with the raw rates. `usd` is exact in cents.
-- uses: parsed_orders, rates_prepare
SELECT o.* REPLACE (o.code AS currency),
    coalesce(r.rate_to_usd, 1) AS exchange_rate,
    round_even(o.total_amount * exchange_rate * 100, 0) / 100 AS usd_amount,
    CASE WHEN o.code = 'USD' THEN 'native_usd' WHEN r.rate_to_usd IS NULL THEN 'assumed_usd' ELSE 'exact' END
        AS fx_rate_source,
    TRY_CAST(usd_amount AS DECIMAL(18, 2)) AS usd
FROM parsed_orders o
LEFT JOIN (SELECT * FROM rates_prepare WHERE currency <> 'USD') r
    ON r.currency = o.code AND r.rate_date = o.order_time
