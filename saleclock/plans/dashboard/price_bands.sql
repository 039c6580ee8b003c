SELECT * FROM (VALUES
    ('Under $10', 0, 10), ('$10–19.99', 10, 20), ('$20–29.99', 20, 30), ('$30–59.99', 30, 60),
    ('$60+', 60, 'Infinity'::DOUBLE)
) bands(price_band, from_price, below_price)
