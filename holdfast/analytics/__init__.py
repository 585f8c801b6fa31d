"""Analytics on churn scores and the underlying usage, contract and support data."""
