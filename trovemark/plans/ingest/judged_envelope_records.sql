WITH lists AS (
    SELECT
        envelope_id,
        unnest(json_keys(document, '$.records')) AS topic,
        unnest(json_extract(document, '$.records.*')) AS entries
    FROM ${opened_envelopes}
    WHERE NOT broken
),
entries AS (SELECT envelope_id, topic, unnest(json_extract(entries, '$[*]')) AS entry FROM lists),
records AS (
    SELECT envelope_id, topic, try(decode(from_base64(entry ->> '$.value'))) AS payload FROM entries
)
SELECT * FROM ${judged_records}
