WITH states AS (
    SELECT
        asset_id,
        last_updated,
        struct_pack(item_id, buy_date, buy_price, buy_currency, quantity, category, purchase_channel)
            AS state,
        state IS DISTINCT FROM lag(state) OVER (PARTITION BY asset_id ORDER BY last_updated) AS begins
    FROM ${settled_snapshots}
),
numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY asset_id ORDER BY last_updated) AS number
    FROM states
)
SELECT
    md5(asset_id || '-' || number) AS version_sk,
    asset_id,
    number::INTEGER AS version_no,
    unnest(state),
    min(last_updated) AS valid_from,
    lead(valid_from) OVER (PARTITION BY asset_id ORDER BY number) AS valid_to,
    max(last_updated) AS last_seen
FROM numbered
GROUP BY asset_id, number, state
