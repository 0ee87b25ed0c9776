-- uses: parsed_customers
SELECT customer_id, phone, clean_phone FROM parsed_customers WHERE NOT from_feed
