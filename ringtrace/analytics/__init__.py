"""Analytics on rings, accounts and fraud. Input links must have both endpoints."""
