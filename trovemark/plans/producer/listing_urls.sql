SELECT
    item_id,
    count(*) AS assets,
    replace(url_encode(item_id), '%2F', '/') AS encoded_name,
    'https://market.example/listings/' || encoded_name AS market_url
FROM inventory
WHERE item_id IS NOT NULL
GROUP BY item_id
