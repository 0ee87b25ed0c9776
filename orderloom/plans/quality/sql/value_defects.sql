-- All orders, raw and from the feed, with a flag for each defect of their own values.
-- uses: parsed_orders, rates_prepare
SELECT *, order_time IS NULL AS bad_date, NOT is_valid AS bad_amount, code IS NULL AS missing_currency,
    coalesce(code <> 'USD', false)
        AND NOT EXISTS (FROM rates_prepare r WHERE r.currency = o.code AND r.rate_date = o.order_time) AS missing_rate
FROM parsed_orders o
