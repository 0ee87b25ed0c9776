-- The valid raw orders, converted, with their working columns.
-- uses: converted_orders
SELECT * FROM converted_orders WHERE is_valid AND NOT from_feed
