-- uses: parsed_orders
WITH compared AS (
    SELECT * FROM parsed_orders WHERE order_id IS NOT NULL OR NOT from_feed
    QUALIFY NOT from_feed OR row_number() OVER (PARTITION BY from_feed, order_id ORDER BY changed_at DESC, feed_seq DESC) = 1
), counts AS (
    SELECT check_name, currency, label, amount, count(*) FILTER (NOT from_feed) AS earlier, count(*) FILTER (from_feed) AS later
    FROM (
        SELECT 'amount' AS check_name, code AS currency, NULL AS label, total_amount AS amount, from_feed
        FROM compared WHERE is_valid
        UNION ALL SELECT 'currency_mix', NULL, code, NULL, from_feed FROM compared
        UNION ALL SELECT 'status_mix', NULL, status, NULL, from_feed FROM compared
        UNION ALL SELECT unnest(['currency_mix', 'status_mix']), NULL, NULL, NULL, NULL
    ) GROUP BY ALL
), gaps AS (
    SELECT check_name, currency, (sum(earlier) OVER whole)::BIGINT AS old_count, (sum(later) OVER whole)::BIGINT AS new_count,
        abs(if(amount IS NULL, earlier, sum(earlier) OVER so_far) / nullif(old_count, 0)
            - if(amount IS NULL, later, sum(later) OVER so_far) / nullif(new_count, 0)) AS gap
    FROM counts WINDOW whole AS (PARTITION BY check_name, currency), so_far AS (whole ORDER BY amount)
)
SELECT check_name, currency, old_count, new_count, if(check_name = 'amount', max(gap), sum(gap) / 2) AS distance
FROM gaps GROUP BY 1, 2, 3, 4
