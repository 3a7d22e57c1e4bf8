SELECT * FROM order_entries WHERE cashier IN ('1', '8', '9')
