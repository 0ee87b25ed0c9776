-- The completed facts with a readable date.
-- uses: facts
SELECT *, order_time::DATE AS order_day FROM facts WHERE status = 'COMPLETED' AND order_time IS NOT NULL
