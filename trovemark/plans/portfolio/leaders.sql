SELECT
    category,
    if(pnl_total_pln > 0, 'gain', 'loss') AS side,
    row_number() OVER (PARTITION BY category, side ORDER BY abs(pnl_total_pln) DESC, asset_id)::INTEGER
        AS rank_no,
    asset_id,
    item_id,
    pnl_total_pln,
    pnl_pct
FROM ${portfolio_fact}
WHERE pnl_total_pln <> 0
QUALIFY rank_no <= 10
