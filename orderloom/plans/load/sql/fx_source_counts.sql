-- uses: facts
SELECT fx_rate_source, count(*) AS order_count FROM facts GROUP BY ALL
