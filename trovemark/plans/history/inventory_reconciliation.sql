WITH source AS (
    SELECT
        asset_id,
        item_id,
        coalesce(buy_price, 0)::DECIMAL(18, 9) AS buy_price,
        trunc(coalesce(quantity, 1))::BIGINT AS quantity
    FROM inventory
)
SELECT
    coalesce(source.asset_id, dim.asset_id) AS asset_id,
    CASE
        WHEN dim.asset_id IS NULL THEN 'not_loaded'
        WHEN source.asset_id IS NULL THEN 'removed'
        WHEN source.item_id IS DISTINCT FROM dim.item_id
            OR source.buy_price IS DISTINCT FROM dim.buy_price
            OR source.quantity IS DISTINCT FROM dim.quantity THEN 'differs'
    END AS status,
    source.item_id AS source_item_id,
    dim.item_id AS dim_item_id,
    source.buy_price AS source_buy_price,
    dim.buy_price AS dim_buy_price,
    source.quantity AS source_quantity,
    dim.quantity AS dim_quantity
FROM source
FULL JOIN ${asset_dimension} AS dim ON source.asset_id = dim.asset_id
WHERE status IS NOT NULL
