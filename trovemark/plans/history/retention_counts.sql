WITH stamped (table_name, key, stamp) AS (
    SELECT 'assets_history', [asset_id], last_updated FROM assets_history
    UNION ALL
    SELECT 'prices_history', [item_id], "timestamp" FROM prices_history
    UNION ALL
    SELECT 'exchange_rates', [from_currency, to_currency], "timestamp" FROM exchange_rates
),
judged AS (
    SELECT
        table_name,
        stamp::DATE AS history_day,
        history_day >= max(history_day) OVER () - 30
            OR stamp = max(stamp) OVER (PARTITION BY table_name, key) AS kept
    FROM stamped
)
SELECT
    table_name,
    history_day,
    count(*) AS rows_before,
    count(*) FILTER (kept) AS rows_kept,
    count(*) FILTER (NOT kept) AS rows_archived
FROM judged
GROUP BY table_name, history_day
