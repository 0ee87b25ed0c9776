SELECT customer_id, count(*) OVER (PARTITION BY customer_id) AS record_count,
    row_number() OVER (PARTITION BY customer_id ORDER BY source_seq) AS record_number, signup_date
FROM raw_customers QUALIFY record_count > 1
