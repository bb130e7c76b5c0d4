WITH judged AS ${judged_envelope_records},
envelopes AS (
    SELECT
        envelope_id,
        broken OR envelope_id IN (SELECT envelope_id FROM judged WHERE NOT readable) AS failed
    FROM ${opened_envelopes}
),
loads AS (
    SELECT
        envelope_id,
        target,
        count(*) FILTER (reason = 'missing_asset_id') AS skipped,
        count(*) - skipped AS offered,
        CASE WHEN count(reason) > skipped THEN 'Errors' WHEN offered > 0 THEN 'Success' END AS status
    FROM judged
    JOIN envelopes USING (envelope_id)
    WHERE target IS NOT NULL AND NOT failed
    GROUP BY envelope_id, target
)
SELECT
    envelope_id,
    failed,
    max(status) FILTER (target = 'assets_history') AS inventory_status,
    max(status) FILTER (target = 'prices_history') AS prices_status,
    max(status) FILTER (target = 'exchange_rates') AS exchange_rates_status,
    coalesce(sum(offered) FILTER (status = 'Success'), 0)::BIGINT AS rows_loaded,
    coalesce(sum(skipped), 0)::BIGINT AS rows_skipped
FROM envelopes
LEFT JOIN loads USING (envelope_id)
GROUP BY envelope_id, failed
