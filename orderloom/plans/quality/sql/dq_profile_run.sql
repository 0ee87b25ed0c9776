-- uses: dq_column_profile, dq_row_counts, dq_duplicate_customers, dq_email_quality
-- uses: dq_phone_patterns, dq_bad_signup_dates, dq_bad_names, dq_bad_amounts
-- uses: dq_status_breakdown, dq_currency_values, dq_orphan_orders, dq_duplicate_orders
-- uses: dq_bad_order_dates, dq_rate_coverage, dq_duplicate_rates, dq_missing_rates
SELECT 'dq_sample_rows' AS check_name, sum(least(row_count, 10))::BIGINT AS result_rows FROM dq_row_counts
UNION ALL SELECT 'dq_column_profile', count(*) FROM dq_column_profile
UNION ALL SELECT 'dq_row_counts', count(*) FROM dq_row_counts
UNION ALL SELECT 'dq_duplicate_customers', count(*) FROM dq_duplicate_customers
UNION ALL SELECT 'dq_email_quality', count(*) FROM dq_email_quality
UNION ALL SELECT 'dq_phone_patterns', count(*) FROM dq_phone_patterns
UNION ALL SELECT 'dq_bad_signup_dates', count(*) FROM dq_bad_signup_dates
UNION ALL SELECT 'dq_bad_names', count(*) FROM dq_bad_names
UNION ALL SELECT 'dq_bad_amounts', count(*) FROM dq_bad_amounts
UNION ALL SELECT 'dq_status_breakdown', count(*) FROM dq_status_breakdown
UNION ALL SELECT 'dq_currency_values', count(*) FROM dq_currency_values
UNION ALL SELECT 'dq_orphan_orders', count(*) FROM dq_orphan_orders
UNION ALL SELECT 'dq_duplicate_orders', count(*) FROM dq_duplicate_orders
UNION ALL SELECT 'dq_bad_order_dates', count(*) FROM dq_bad_order_dates
UNION ALL SELECT 'dq_rate_coverage', count(*) FROM dq_rate_coverage
UNION ALL SELECT 'dq_duplicate_rates', count(*) FROM dq_duplicate_rates
UNION ALL SELECT 'dq_missing_rates', count(*) FROM dq_missing_rates
