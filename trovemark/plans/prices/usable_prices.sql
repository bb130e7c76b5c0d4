SELECT * FROM ${staged_prices} WHERE price_usd > 0
