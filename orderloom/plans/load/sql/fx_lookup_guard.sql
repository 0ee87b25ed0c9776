-- uses: usable_rates
SELECT currency, rate_date, count(*) AS rate_count, min(rate_to_usd) AS min_rate, max(rate_to_usd) AS max_rate
FROM usable_rates GROUP BY ALL HAVING rate_count > 1
