SELECT * FROM customers WHERE customer_country IS NOT NULL
