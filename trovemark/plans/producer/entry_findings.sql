SELECT asset_id, item_id, field_name, effect, found
FROM inventory, LATERAL (
    VALUES
    ('item_id', 'unpublished', item_id, item_id IS NULL),
    ('asset_id', 'rejected', asset_id, asset_id = ''),
    (
        'buy_date', 'rejected', buy_date,
        NOT regexp_full_match(buy_date, '\d{4}-\d\d-\d\d')
            OR buy_date IS DISTINCT FROM try_cast(buy_date AS DATE)::VARCHAR
    ),
    ('buy_price', 'defaulted', NULL, buy_price IS NULL),
    ('buy_currency', 'defaulted', NULL, buy_currency IS NULL),
    ('quantity', 'defaulted', NULL, quantity IS NULL),
    ('category', 'defaulted', NULL, category IS NULL),
    ('purchase_channel', 'defaulted', NULL, purchase_channel IS NULL),
    ('quantity', 'truncated', quantity::VARCHAR, quantity <> trunc(quantity)),
    ('buy_currency', 'unconverted', buy_currency, upper(trim(buy_currency, ' ')) <> 'PLN'),
    ('buy_price', 'not_positive', buy_price::VARCHAR, buy_price <= 0),
    ('quantity', 'not_positive', quantity::VARCHAR, trunc(quantity) <= 0)
) AS checks (field_name, effect, found, applies)
WHERE applies
