WITH dated AS (
    SELECT *, last_updated::DATE >= max(last_updated::DATE) OVER () - 6 AS is_new
    FROM assets_history
),
earlier AS (
    WITH assets_history AS (SELECT * FROM dated WHERE NOT is_new)
    SELECT * FROM ${asset_dimension}
)
SELECT
    merged.*,
    CASE
        WHEN earlier.asset_id IS NULL THEN 'inserted'
        WHEN merged.asset_id NOT IN (SELECT asset_id FROM dated WHERE is_new) THEN 'untouched'
        WHEN merged.item_id = earlier.item_id
            AND merged.buy_date IS NOT DISTINCT FROM earlier.buy_date
            AND merged.buy_price IS NOT DISTINCT FROM earlier.buy_price
            AND merged.buy_currency IS NOT DISTINCT FROM earlier.buy_currency
            AND merged.quantity IS NOT DISTINCT FROM earlier.quantity
            AND merged.category IS NOT DISTINCT FROM earlier.category
            AND merged.purchase_channel IS NOT DISTINCT FROM earlier.purchase_channel
            THEN 'refreshed'
        ELSE 'updated'
    END AS outcome
FROM ${asset_dimension} AS merged
LEFT JOIN earlier ON merged.asset_id = earlier.asset_id
