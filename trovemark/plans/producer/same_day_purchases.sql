SELECT
    asset_id,
    item_id,
    buy_date,
    count(*) OVER (PARTITION BY item_id, buy_date) AS group_size,
    nullif(
        min(asset_id) OVER (
            PARTITION BY item_id, buy_date, buy_price, buy_currency, quantity, purchase_channel
        ),
        asset_id
    ) AS duplicate_of
FROM inventory
WHERE item_id <> '' AND buy_date <> ''
QUALIFY group_size > 1
