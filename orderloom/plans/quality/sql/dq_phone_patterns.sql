SELECT customer_id, phone, CASE
    WHEN regexp_full_match(coalesce(phone, ''), ' *') THEN 'missing'
    WHEN regexp_matches(phone, '[A-Za-z]') THEN 'contains letters'
    WHEN regexp_matches(phone, '[^0-9]') THEN 'has formatting characters'
    ELSE 'digits only' END AS phone_pattern
FROM raw_customers
