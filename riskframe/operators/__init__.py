"""DataFrame operators. They take DataFrames and settings and are independent of table storage."""
