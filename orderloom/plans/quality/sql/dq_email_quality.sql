WITH kinds AS (
    SELECT email, regexp_full_match(email, ' *') AS blank, regexp_matches(email, '(?s).@.+\..') AS shaped
    FROM raw_customers
)
SELECT count(*) AS total_rows,
    if(count(*) > 0, count(*) - count(email), NULL) AS null_email,
    if(count(email) > 0, count(*) FILTER (blank), NULL) AS blank_email,
    if(count(*) > 0, count(*) FILTER (NOT blank AND NOT shaped), NULL) AS malformed_email
FROM kinds
