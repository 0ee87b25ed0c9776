-- uses: parsed_customers
SELECT customer_id,
    any_value(bare_name ORDER BY signup_time DESC NULLS LAST, source_seq DESC) AS full_name,
    any_value(nullif(bare_email, 'unknown@domain.com') ORDER BY signup_time DESC NULLS LAST, source_seq DESC) AS email,
    any_value(clean_phone ORDER BY signup_time DESC NULLS LAST, source_seq DESC) AS phone,
    min(signup_time) AS first_signup, count(*) AS record_count
FROM parsed_customers WHERE NOT from_feed AND customer_id IS NOT NULL GROUP BY customer_id
