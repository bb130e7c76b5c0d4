WITH puts AS (
    SELECT *, CASE WHEN json_valid(item_json) THEN item_json::JSON END AS item FROM inventory_puts
)
SELECT
    put_id,
    put_at,
    if(json_type(item, '$.asset_id.S') = 'VARCHAR', item ->> '$.asset_id.S', NULL)
        AS asset_id,
    if(json_type(item, '$.item_id.S') = 'VARCHAR', item ->> '$.item_id.S', NULL)
        AS item_id,
    try_cast(item ->> '$.buy_price.N' AS DECIMAL(18, 9)) AS buy_price,
    if(json_type(item, '$.buy_currency.S') = 'VARCHAR', item ->> '$.buy_currency.S', NULL)
        AS buy_currency,
    if(json_type(item, '$.buy_date.S') = 'VARCHAR', item ->> '$.buy_date.S', NULL)
        AS buy_date,
    if(json_type(item, '$.category.S') = 'VARCHAR', item ->> '$.category.S', NULL)
        AS category,
    if(json_type(item, '$.purchase_channel.S') = 'VARCHAR', item ->> '$.purchase_channel.S', NULL)
        AS purchase_channel,
    try_cast(item ->> '$.quantity.N' AS DECIMAL(18, 9)) AS quantity,
    if(json_type(item, '$.updated_at.S') = 'VARCHAR', item ->> '$.updated_at.S', NULL)
        AS updated_at,
    if(json_type(item, '$.listing_url.S') = 'VARCHAR', item ->> '$.listing_url.S', NULL)
        AS listing_url
FROM puts
WHERE asset_id <> ''
