"""Test suite. All IDs, credentials and malformed lines are synthetic."""
