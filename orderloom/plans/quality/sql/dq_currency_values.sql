SELECT format('[{}]', coalesce(currency, 'NULL')) AS currency_raw, count(*) AS order_count
FROM raw_orders GROUP BY currency
