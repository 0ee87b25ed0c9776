-- uses: dim_customers
SELECT * REPLACE (nullif(full_name, '') AS full_name, nullif(signup_date, '') AS signup_date) FROM dim_customers
