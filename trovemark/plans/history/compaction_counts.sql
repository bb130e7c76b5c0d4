WITH copies (table_name, history_day, copies) AS (
    SELECT 'assets_history', last_updated::DATE, copies
    FROM (SELECT *, count(*) AS copies FROM assets_history GROUP BY ALL)
    UNION ALL
    SELECT 'prices_history', "timestamp"::DATE, copies
    FROM (SELECT *, count(*) AS copies FROM prices_history GROUP BY ALL)
    UNION ALL
    SELECT 'exchange_rates', "timestamp"::DATE, copies
    FROM (SELECT *, count(*) AS copies FROM exchange_rates GROUP BY ALL)
)
SELECT
    table_name,
    history_day,
    sum(copies)::BIGINT AS rows_before,
    count(*) AS rows_after,
    rows_before - rows_after AS rows_removed
FROM copies
GROUP BY table_name, history_day
