-- uses: facts, rates_prepare
SELECT currency, CASE
    WHEN currency IS NULL THEN 'no_currency'
    WHEN currency NOT IN (SELECT currency FROM rates_prepare) THEN 'never_quoted'
    WHEN order_time IS NULL THEN 'no_date'
    WHEN EXISTS (FROM rates_prepare r WHERE r.currency = f.currency AND rate_date::DATE = order_time::DATE)
        THEN 'time_mismatch'
    ELSE 'no_rate_that_day' END AS cause,
    count(*) AS order_count, count(DISTINCT customer_id) AS customer_count, sum(usd)::DOUBLE AS usd_total
FROM facts f WHERE fx_rate_source = 'assumed_usd' GROUP BY 1, 2
