-- Every customer with their cohort and totals, which are exact in cents.
-- uses: newest_records, facts
SELECT customer_id, full_name, strftime(signup_time, '%Y-%m') AS customer_cohort, count(is_valid) AS orders,
    coalesce(sum(usd) FILTER (status = 'COMPLETED'), 0) AS worth,
    coalesce(sum(usd) FILTER (status = 'COMPLETED' AND fx_rate_source = 'assumed_usd'), 0) AS assumed
FROM newest_records LEFT JOIN facts USING (customer_id) GROUP BY ALL
