"""Graph operators: DataFrame transformations independent of file I/O and fraud-specific logic."""
