WITH bodies AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM price_responses
)
SELECT
    *,
    coalesce(json_type(document) = 'OBJECT', false) AS readable,
    trim(replace(replace(document ->> '$.lowest_price', '$', ''), ',', ''), ' ') AS shown,
    CASE
        WHEN status_code = 200
            AND (document -> '$.success')::VARCHAR = 'true'
            AND json_type(document, '$.lowest_price') = 'VARCHAR'
            AND regexp_full_match(shown, '[+-]?[0-9]+(\.[0-9]+)?')
            AND isfinite(try_cast(shown AS DOUBLE))
            THEN try_cast(shown AS DOUBLE)
    END AS price_usd
FROM bodies
