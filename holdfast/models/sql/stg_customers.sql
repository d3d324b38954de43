SELECT customer_id, customer_country AS country FROM customers
