-- uses: dim_customers
SELECT (SELECT count(*) FROM raw_customers) AS raw_rows,
    count(*) AS unique_customers,
    (SELECT count(*) FROM raw_customers) - count(*) AS duplicates_removed,
    count(*) FILTER (email = 'unknown@domain.com') AS placeholder_emails,
    count(*) - count(phone) AS missing_phones
FROM dim_customers
