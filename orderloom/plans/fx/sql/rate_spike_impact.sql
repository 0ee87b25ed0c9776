-- uses: facts, rates_prepare
WITH spikes AS (
    SELECT *, lag(rate_to_usd) OVER in_time AS previous_rate, lead(rate_to_usd) OVER in_time AS next_rate
    FROM rates_prepare WHERE currency <> 'USD'
    WINDOW in_time AS (PARTITION BY currency ORDER BY rate_date)
    QUALIFY (rate_to_usd > 1.2 * previous_rate AND rate_to_usd > 1.2 * next_rate)
        OR (previous_rate > 1.2 * rate_to_usd AND next_rate > 1.2 * rate_to_usd)
)
SELECT s.*, count(usd) AS order_count, coalesce(sum(usd), 0)::DOUBLE AS usd_total
FROM spikes s LEFT JOIN facts f ON f.currency = s.currency AND f.order_time = s.rate_date GROUP BY ALL
