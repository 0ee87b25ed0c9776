-- uses: parsed_customers
SELECT customer_id, email, clean_email FROM parsed_customers WHERE NOT from_feed
