SELECT last_updated::DATE AS held_on, asset_id, item_id, quantity, buy_price
FROM ${settled_snapshots}
QUALIFY last_updated = max(last_updated) OVER (PARTITION BY asset_id, held_on)
