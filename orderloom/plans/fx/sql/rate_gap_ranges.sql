-- uses: parsed_orders, rates_prepare
WITH ordered AS (
    SELECT code AS currency, order_time::DATE AS day, count(*) AS orders FROM parsed_orders
    WHERE NOT from_feed AND is_valid AND order_time IS NOT NULL AND code <> 'USD' GROUP BY 1, 2
), needed AS (
    SELECT currency, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM ordered GROUP BY currency
), uncovered AS (
    SELECT *, day - (row_number() OVER (PARTITION BY currency ORDER BY day))::INT AS run
    FROM needed ANTI JOIN (SELECT currency, rate_date::DATE AS day FROM rates_prepare) USING (currency, day)
)
SELECT currency, min(day) AS gap_start, max(day) AS gap_end, count(*) AS gap_days,
    coalesce(sum(orders), 0)::BIGINT AS order_count
FROM uncovered LEFT JOIN ordered USING (currency, day) GROUP BY currency, run
