"""Analytics on lake tables. Each function takes DataFrames and returns one, so inputs need not be stored tables."""
