-- uses: parsed_customers, newest_records
SELECT customer_id, count(*) AS record_count, count(DISTINCT r.bare_name) AS distinct_names,
    count(DISTINCT r.bare_email) AS distinct_emails, count(DISTINCT r.clean_phone) AS distinct_phones,
    bool_or(kept.bare_email IS NULL AND r.bare_email IS NOT NULL) AS email_lost,
    bool_or(kept.clean_phone IS NULL AND r.clean_phone IS NOT NULL) AS phone_lost,
    bool_or(date_diff('month', r.signup_time, kept.signup_time) > 0) IS TRUE AS cohort_moved
FROM parsed_customers r JOIN newest_records kept USING (customer_id)
WHERE NOT r.from_feed GROUP BY customer_id HAVING record_count > 1
