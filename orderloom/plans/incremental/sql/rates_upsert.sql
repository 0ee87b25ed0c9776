-- uses: usable_rates, rates_prepare
WITH delivered AS (
    SELECT * FROM usable_rates WHERE from_feed
    QUALIFY row_number() OVER (PARTITION BY currency, rate_date ORDER BY changed_at DESC, feed_seq DESC) = 1
)
SELECT currency, rate_date, coalesce(d.rate_to_usd, s.rate_to_usd) AS rate_to_usd, s.rate_to_usd AS previous_rate,
    CASE WHEN s.rate_to_usd IS NULL THEN 'inserted' WHEN s.rate_to_usd <> d.rate_to_usd THEN 'updated'
        ELSE 'unchanged' END AS change
FROM rates_prepare s FULL JOIN delivered d USING (currency, rate_date)
