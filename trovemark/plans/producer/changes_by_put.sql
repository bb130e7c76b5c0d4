WITH states AS (FROM ${valid_puts} UNION ALL BY NAME FROM inventory),
texts AS (
    SELECT put_id, put_at, asset_id AS asset, COLUMNS(* EXCLUDE (put_id, put_at))::VARCHAR
    FROM states
),
steps AS (
    SELECT *, lag(new_value) OVER in_order AS old_value
    FROM texts
    UNPIVOT INCLUDE NULLS (new_value FOR field_name IN (COLUMNS(* EXCLUDE (put_id, put_at, asset))))
    WINDOW in_order AS (PARTITION BY asset, field_name ORDER BY put_at NULLS FIRST, put_id)
)
SELECT
    put_id,
    field_name,
    asset AS asset_id,
    put_at,
    CASE WHEN old_value IS NULL THEN 'set' WHEN new_value IS NULL THEN 'cleared' ELSE 'changed' END
        AS change_type,
    old_value,
    new_value
FROM steps
WHERE put_id IS NOT NULL AND old_value IS DISTINCT FROM new_value
