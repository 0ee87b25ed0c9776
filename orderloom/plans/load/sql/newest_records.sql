-- The newest raw record of each customer, with its working columns.
-- uses: parsed_customers
SELECT * FROM parsed_customers WHERE NOT from_feed
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY signup_time DESC NULLS LAST, source_seq DESC) = 1
