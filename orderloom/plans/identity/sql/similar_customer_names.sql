-- Compares lists of code points, because `levenshtein` here counts bytes.
-- uses: newest_records
WITH names AS (
    SELECT customer_id, signup_time::DATE AS signup_day, regexp_extract_all(lower(bare_name), '(?s).') AS letters
    FROM newest_records
), pairs AS (
    SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b, a.signup_day, a.letters AS x, b.letters AS y,
        list_position([p[1] IS DISTINCT FROM p[2] FOR p IN list_zip(a.letters, b.letters)], true) AS split
    FROM names a JOIN names b ON a.signup_day = b.signup_day AND a.customer_id < b.customer_id
    WHERE abs(len(a.letters) - len(b.letters)) <= 1
)
SELECT customer_id_a, customer_id_b, signup_day, (x <> y)::BIGINT AS edit_distance FROM pairs
WHERE x = y OR x[split + 1:] = y[split + 1:] OR x[split + 1:] = y[split:] OR x[split:] = y[split + 1:]
