-- The rates, raw and from the feed, that have a currency, a readable date and a value above zero.
SELECT * FROM (
    SELECT nullif(upper(regexp_replace(currency, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), '') AS currency,
        CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?')
            AND date >= '0001' THEN TRY_CAST(date AS TIMESTAMP) END AS rate_date,
        rate_to_usd, changed_at, feed_seq, feed_seq IS NOT NULL AS from_feed
    FROM (SELECT * FROM raw_rates UNION ALL BY NAME SELECT * FROM rate_feed)
)
WHERE currency IS NOT NULL AND rate_date IS NOT NULL AND rate_to_usd > 0 AND NOT isnan(rate_to_usd)
