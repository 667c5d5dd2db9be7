"""End-to-end jobs: the health report, per-request runs and the history table."""
