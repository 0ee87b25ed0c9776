-- uses: newest_records
SELECT customer_id, full_name, clean_email AS email, clean_phone AS phone, signup_date FROM newest_records
