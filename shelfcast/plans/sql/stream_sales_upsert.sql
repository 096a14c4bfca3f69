SELECT * EXCLUDE (received_at) FROM sales
