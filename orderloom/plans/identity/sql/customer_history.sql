-- uses: parsed_customers
WITH states AS (
    SELECT customer_id, signup_time AS valid_from, full_name, clean_email AS email, clean_phone AS phone
    FROM parsed_customers WHERE NOT from_feed AND customer_id IS NOT NULL AND signup_time IS NOT NULL
    QUALIFY source_seq = max(source_seq) OVER (PARTITION BY customer_id, signup_time)
), openings AS (
    SELECT * FROM states
    QUALIFY [full_name, email, phone]
        IS DISTINCT FROM lag([full_name, email, phone]) OVER (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT customer_id, row_number() OVER in_time AS version, full_name, email, phone, valid_from,
    lead(valid_from) OVER in_time AS valid_to
FROM openings WINDOW in_time AS (PARTITION BY customer_id ORDER BY valid_from)
