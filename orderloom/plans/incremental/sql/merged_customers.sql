-- The newest record of each customer among the raw records and the feed.
-- uses: parsed_customers
SELECT * FROM parsed_customers
QUALIFY row_number() OVER (PARTITION BY customer_id
    ORDER BY signup_time DESC NULLS LAST, from_feed DESC, changed_at DESC, feed_seq DESC, source_seq DESC) = 1
