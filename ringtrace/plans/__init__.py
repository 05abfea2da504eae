"""Utilities for truncating lineage, handling skew and making jobs safe to retry."""
