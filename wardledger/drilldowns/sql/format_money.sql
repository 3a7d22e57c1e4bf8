SELECT service_id, price, price_type,
       'MWK ' || if(price < 0, '-', '') || format('{:,}', trunc(abs(price))::BIGINT)
           || right(price::TEXT, 3) AS printed_price,
       'MWK ' || if(amount_paid < 0, '-', '') || format('{:,}', trunc(abs(amount_paid))::BIGINT)
           || right(amount_paid::TEXT, 3) AS printed_payments
FROM service_prices LEFT JOIN ${grouped_sum} USING (service_id)
WHERE voided = 0
