"""DuckDB reference queries for the estimation jobs that produce exact results."""

FREQUENT_PRICES = """
SELECT symbol, price, (sum(count(*)) OVER (PARTITION BY symbol))::BIGINT AS symbol_trades,
    count(*) AS price_trades
FROM trades_raw GROUP BY 1, 2 QUALIFY price_trades >= 3 AND price_trades * 500 >= symbol_trades
"""
