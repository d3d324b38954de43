SELECT customer_id, subscription_id, from_date, to_date FROM activity WHERE from_date <= to_date
