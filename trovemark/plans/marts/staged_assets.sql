-- A double goes through its shortest text, so that halves are judged on the decimal value.
SELECT
    asset_id,
    item_id,
    buy_date,
    try_cast(buy_price::VARCHAR AS DECIMAL(18, 9)) AS buy_price,
    upper(buy_currency) AS buy_currency,
    quantity,
    array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN split(category, ' ')], ' ')
        AS category,
    purchase_channel,
    last_updated
FROM assets_history
