-- All customer records, raw and from the feed, with their readable signup time and cleaned values.
SELECT *,
    feed_seq IS NOT NULL AS from_feed,
    CASE WHEN regexp_full_match(signup_date, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?')
        AND signup_date >= '0001' THEN TRY_CAST(signup_date AS TIMESTAMP) END AS signup_time,
    nullif(regexp_replace(full_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') AS bare_name,
    nullif(regexp_replace(email, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') AS bare_email,
    coalesce(bare_email, 'unknown@domain.com') AS clean_email,
    nullif(regexp_replace(phone, '\P{Nd}', '', 'g'), '') AS clean_phone
FROM (SELECT * FROM raw_customers UNION ALL BY NAME SELECT * FROM customer_feed)
