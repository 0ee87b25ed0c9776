-- The last version of each order in the feed, converted.
-- uses: converted_orders
SELECT * FROM converted_orders WHERE from_feed AND order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, feed_seq DESC) = 1
