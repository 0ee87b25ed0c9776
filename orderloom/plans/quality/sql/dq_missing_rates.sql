-- uses: parsed_orders
WITH considered AS (
    SELECT order_id, order_date, currency, total_amount FROM parsed_orders WHERE NOT from_feed AND currency <> 'USD'
), quotes AS (
    SELECT currency, date AS order_date, coalesce(isnan(rate_to_usd), true) AS is_empty FROM raw_rates
)
SELECT * FROM considered ANTI JOIN quotes USING (currency, order_date)
UNION ALL
SELECT considered.* FROM considered JOIN quotes USING (currency, order_date) WHERE is_empty
