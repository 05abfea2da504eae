"""Incremental maintenance of stored link and ring tables."""
