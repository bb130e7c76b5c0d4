-- One staged row per asset and time. Nulls sort last in either direction.
SELECT *
FROM ${staged_assets}
QUALIFY row_number() OVER (
    PARTITION BY asset_id, last_updated
    ORDER BY item_id DESC, buy_date DESC, buy_price DESC, buy_currency DESC, quantity DESC,
        category DESC, purchase_channel DESC
) = 1
