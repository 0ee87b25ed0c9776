SELECT currency, date, count(*) AS rate_count FROM raw_rates GROUP BY ALL HAVING rate_count > 1
