-- uses: merged_customers, dim_customers
SELECT m.customer_id, m.full_name, clean_email AS email, clean_phone AS phone, m.signup_date, CASE
    WHEN d.email IS NULL THEN 'inserted'
    WHEN [m.full_name, clean_email, clean_phone, m.signup_date]
        IS DISTINCT FROM [d.full_name, d.email, d.phone, d.signup_date] THEN 'updated'
    ELSE 'unchanged' END AS change
FROM merged_customers m LEFT JOIN dim_customers d ON d.customer_id IS NOT DISTINCT FROM m.customer_id
