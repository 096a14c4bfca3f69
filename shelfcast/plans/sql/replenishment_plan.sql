FROM orders_due
