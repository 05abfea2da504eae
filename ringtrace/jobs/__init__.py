"""End-to-end batch jobs that read files or tables, quarantine rejected input, and write the results."""
