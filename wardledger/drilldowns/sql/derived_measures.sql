SELECT *, price::DECIMAL(38, 2) * quantity AS expected, expected - amount_paid AS shortfall
FROM ${with_live_tariffs}
