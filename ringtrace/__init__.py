"""Detect and analyse rings of accounts that share identity attributes, using Spark."""
