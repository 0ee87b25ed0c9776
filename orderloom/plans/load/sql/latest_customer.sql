-- uses: newest_records
SELECT customer_id, full_name, email, phone, signup_date FROM newest_records
