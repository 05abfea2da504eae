"""Models trained on the link graph and analyst verdicts."""
