-- uses: fct_orders_asof, rates_prepare, sales
WITH year_old AS (
    SELECT currency, strftime(rate_date + INTERVAL 1 YEAR, '%Y-%m') AS order_month,
        list(rate_to_usd ORDER BY rate_to_usd) AS quotes
    FROM rates_prepare GROUP BY ALL
), restated AS (
    SELECT order_month, currency, usd_amount::DECIMAL(18, 2) AS usd,
        if(currency = 'USD', 1, (quotes[(len(quotes) + 1) // 2] + quotes[len(quotes) // 2 + 1]) / 2) AS rate,
        (round_even(total_amount * rate * 100, 0) / 100)::DECIMAL(18, 2) AS constant
    FROM (SELECT *, order_date[:7] AS order_month FROM fct_orders_asof) LEFT JOIN year_old USING (currency, order_month)
    WHERE status = 'COMPLETED' AND fx_rate_source <> 'assumed_usd' AND order_date IN (SELECT order_date FROM sales)
)
SELECT order_month, currency, count(*) AS order_count, sum(usd)::DOUBLE AS revenue_usd,
    sum(constant)::DOUBLE AS constant_currency_usd, sum(usd - constant)::DOUBLE AS fx_effect_usd
FROM restated GROUP BY ALL
