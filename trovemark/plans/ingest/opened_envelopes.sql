SELECT
    envelope_id,
    CASE WHEN json_valid(body) THEN body::JSON END AS document,
    coalesce(
        json_type(document) <> 'OBJECT'
            OR coalesce(json_type(document, '$.records'), 'OBJECT') <> 'OBJECT'
            OR len([kind FOR kind IN json_type(document, '$.records.*') IF kind <> 'ARRAY']) > 0,
        true
    ) AS broken
FROM event_envelopes
