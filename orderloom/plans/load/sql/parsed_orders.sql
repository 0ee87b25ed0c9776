-- All orders, raw and from the feed, with NaN as null, their readable time and their normalized currency.
SELECT * REPLACE (if(isnan(total_amount), NULL, total_amount) AS total_amount),
    feed_seq IS NOT NULL AS from_feed,
    coalesce(total_amount > 0 AND NOT isnan(total_amount), false) AS is_valid,
    CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?')
        AND order_date >= '0001' THEN TRY_CAST(order_date AS TIMESTAMP) END AS order_time,
    nullif(upper(regexp_replace(currency, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), '') AS code
FROM (SELECT * FROM raw_orders UNION ALL BY NAME SELECT * FROM order_feed)
