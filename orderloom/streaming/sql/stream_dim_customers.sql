-- uses: parsed_customers
SELECT customer_id, full_name, clean_email AS email, clean_phone AS phone, signup_date, changed_at
FROM parsed_customers WHERE from_feed
QUALIFY row_number() OVER (PARTITION BY customer_id
    ORDER BY signup_time DESC NULLS LAST, changed_at DESC, feed_seq DESC) = 1
