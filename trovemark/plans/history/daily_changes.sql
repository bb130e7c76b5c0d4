WITH holdings AS (
    SELECT *, min(held_on) OVER (PARTITION BY asset_id) AS first_held FROM ${daily_holdings}
),
days AS (SELECT held_on, lead(held_on) OVER (ORDER BY held_on) AS next_day FROM holdings GROUP BY 1),
earlier AS (SELECT next_day AS snapshot_day, * FROM holdings JOIN days USING (held_on)),
later AS (SELECT held_on AS snapshot_day, * FROM holdings)
SELECT
    snapshot_day,
    asset_id,
    coalesce(later.item_id, earlier.item_id) AS item_id,
    CASE
        WHEN later.held_on IS NULL THEN 'removed'
        WHEN later.held_on = later.first_held THEN 'added'
        WHEN earlier.held_on IS NULL THEN 'returned'
        WHEN earlier.quantity IS DISTINCT FROM later.quantity THEN 'resized'
    END AS change_type,
    earlier.quantity AS old_quantity,
    later.quantity AS new_quantity
FROM earlier
FULL JOIN later USING (snapshot_day, asset_id)
WHERE change_type IS NOT NULL AND snapshot_day > (SELECT min(held_on) FROM days)
