-- uses: parsed_customers
WITH RECURSIVE records AS (
    SELECT * FROM parsed_customers WHERE NOT from_feed AND customer_id IS NOT NULL
), contacts AS (
    SELECT customer_id, lower(bare_email) AS contact FROM records
    WHERE contains(contact, '@') AND contact <> 'unknown@domain.com'
    UNION
    SELECT customer_id, clean_phone FROM records
    WHERE length(clean_phone) >= 10 AND clean_phone <> repeat(clean_phone[1], length(clean_phone))
), links AS (
    SELECT a.customer_id AS one, b.customer_id AS other FROM contacts a JOIN contacts b USING (contact)
), reached(customer_id, origin) AS (
    SELECT customer_id, customer_id FROM records
    UNION
    SELECT other, origin FROM reached JOIN links ON one = customer_id WHERE origin < other
)
SELECT customer_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached GROUP BY customer_id
