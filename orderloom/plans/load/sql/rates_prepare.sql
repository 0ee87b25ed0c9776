-- uses: usable_rates
SELECT currency, rate_date, rate_to_usd FROM usable_rates WHERE NOT from_feed
