-- Judges the rows of a table "records" that has a topic and a payload.
WITH documents AS (
    SELECT
        *,
        CASE
            WHEN contains(topic, 'db-inventory-events') THEN 'assets_history'
            WHEN contains(topic, 'market-price-events') THEN 'prices_history'
            WHEN contains(topic, 'exchange-rate-events') THEN 'exchange_rates'
        END AS target,
        CASE WHEN json_valid(payload) THEN payload::JSON END AS document
    FROM records
),
typed AS (
    SELECT
        *,
        coalesce(json_type(document) = 'OBJECT', false) AS readable,
        document ->> '$.asset_id' AS asset_id,
        document ->> '$.item_id' AS item_id,
        document ->> '$.buy_date' AS date_text,
        document ->> '$.buy_price' AS cost_text,
        document ->> '$.buy_currency' AS buy_currency,
        document ->> '$.quantity' AS quantity_text,
        document ->> '$.category' AS category,
        document ->> '$.purchase_channel' AS purchase_channel,
        document ->> '$.price_usd' AS price_text,
        document ->> '$.from_currency' AS from_currency,
        document ->> '$.to_currency' AS to_currency,
        document ->> '$.rate' AS rate_text,
        document ->> '$.source' AS source,
        document ->> '$.timestamp' AS time_text,
        [
            CASE
                WHEN regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                    AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE)
            END
            FOR text IN [cost_text, quantity_text, price_text, rate_text]
        ] AS numbers
    FROM documents
),
parsed AS (
    SELECT
        *,
        numbers[1] AS buy_price,
        CASE WHEN numbers[2] % 1 = 0 THEN try_cast(quantity_text AS BIGINT) END AS quantity,
        numbers[3] AS price_usd,
        numbers[4] AS rate,
        CASE
            WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d') THEN try_cast(date_text AS DATE)
        END AS buy_date,
        regexp_extract(
            time_text,
            '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,6})?)'
                || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?$',
            ['clock', 'sign', 'hours', 'minutes']
        ) AS written,
        try_cast(written['clock'] AS TIMESTAMP) - to_minutes(
            if(written['sign'] = '-', -1, 1) * coalesce(
                try_cast(written['hours'] AS INTEGER) * 60 + try_cast(written['minutes'] AS INTEGER), 0
            )
        ) AS event_ts
    FROM typed
),
judged AS (
    SELECT
        *,
        target = 'assets_history' AS is_asset,
        target = 'prices_history' AS is_price,
        target = 'exchange_rates' AS is_rate,
        CASE
            WHEN target IS NULL THEN ['unknown_topic']
            WHEN NOT readable THEN ['malformed']
            WHEN is_asset AND coalesce(asset_id, '') = '' THEN ['missing_asset_id', 'asset_id']
            WHEN NOT is_rate AND item_id IS NULL THEN ['missing_required', 'item_id']
            WHEN is_rate AND from_currency IS NULL THEN ['missing_required', 'from_currency']
            WHEN is_rate AND to_currency IS NULL THEN ['missing_required', 'to_currency']
            WHEN is_rate AND rate_text IS NULL THEN ['missing_required', 'rate']
            WHEN time_text IS NULL THEN ['missing_required', 'timestamp']
            WHEN is_asset AND date_text NOTNULL AND buy_date ISNULL THEN ['bad_value', 'buy_date']
            WHEN is_asset AND cost_text NOTNULL AND buy_price ISNULL THEN ['bad_value', 'buy_price']
            WHEN is_asset AND quantity_text NOTNULL AND quantity ISNULL
                THEN ['bad_value', 'quantity']
            WHEN is_price AND price_text NOTNULL AND price_usd ISNULL
                THEN ['bad_value', 'price_usd']
            WHEN is_rate AND rate IS NULL THEN ['bad_value', 'rate']
            WHEN event_ts IS NULL THEN ['bad_value', 'timestamp']
        END AS fault
    FROM parsed
)
SELECT
    *,
    fault[1] AS reason,
    fault[2] AS field_name,
    {
        asset_id: if(is_asset, asset_id, NULL),
        item_id: if(is_rate, NULL, item_id),
        buy_date: if(is_asset, buy_date, NULL),
        buy_price: if(is_asset, buy_price, NULL),
        buy_currency: if(is_asset, buy_currency, NULL),
        quantity: if(is_asset, quantity, NULL),
        category: if(is_asset, category, NULL),
        purchase_channel: if(is_asset, purchase_channel, NULL),
        price_usd: if(is_price, price_usd, NULL),
        from_currency: if(is_rate, from_currency, NULL),
        to_currency: if(is_rate, to_currency, NULL),
        rate: if(is_rate, rate, NULL),
        source: if(is_rate, source, NULL),
        event_ts: event_ts
    } AS fields
FROM judged
