-- uses: order_defects
SELECT order_id, customer_id, order_date, total_amount, currency, status, reasons FROM order_defects WHERE reasons <> ''
