SELECT customer_id, count(*) AS record_count, string_agg(signup_date, ' | ' ORDER BY source_seq) AS signup_dates
FROM raw_customers GROUP BY ALL HAVING record_count > 1
