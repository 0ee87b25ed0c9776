-- uses: parsed_customers
SELECT customer_id, signup_date FROM parsed_customers
WHERE NOT from_feed AND (strftime(signup_time, '%Y-%m-%d') = signup_date) IS NOT TRUE
