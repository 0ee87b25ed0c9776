-- uses: value_defects
SELECT date_trunc('hour', changed_at) AS hour_start, count(*) AS row_count,
    count(*) FILTER (bad_amount) AS bad_amount, count(*) FILTER (bad_date) AS bad_date,
    count(*) FILTER (missing_currency) AS missing_currency, count(*) FILTER (missing_rate) AS missing_rate
FROM value_defects WHERE from_feed GROUP BY hour_start
