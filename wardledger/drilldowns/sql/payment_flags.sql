SELECT *, (full_price >= 1000) IS TRUE AS is_paying, (full_price = 0) IS TRUE AS is_free,
       (amount_paid < full_price) IS TRUE AS is_underpaid
FROM order_entries
