WITH winners AS (
    SELECT * EXCLUDE (put_id, put_at)
    FROM ${valid_puts}
    QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY put_at DESC, put_id DESC) = 1
)
SELECT *, if(asset_id IN (SELECT asset_id FROM inventory), 'replaced', 'inserted') AS outcome
FROM winners
UNION ALL
SELECT *, 'kept' FROM inventory ANTI JOIN winners USING (asset_id)
