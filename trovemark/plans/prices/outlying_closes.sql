WITH closes AS ${daily_closes},
around AS (
    SELECT own.*, list(other.close_usd::DECIMAL(38, 9) ORDER BY other.close_usd) AS others
    FROM closes AS own
    JOIN closes AS other
        ON own.item_id = other.item_id AND abs(own.price_day - other.price_day) BETWEEN 1 AND 7
    GROUP BY ALL
),
middles AS (
    SELECT *, others[(len(others) + 1) // 2] + others[len(others) // 2 + 1] AS twice_median
    FROM around
    WHERE len(others) >= 4
)
SELECT
    item_id,
    price_day,
    close_usd,
    twice_median / 2 AS median_usd,
    len(others)::INTEGER AS neighbours,
    CASE
        WHEN 2 * close_usd::DECIMAL(38, 9) >= 3 * twice_median THEN 'spike'
        WHEN 6 * close_usd::DECIMAL(38, 9) <= twice_median THEN 'dip'
    END AS direction
FROM middles
WHERE direction IS NOT NULL
