"""End-to-end jobs: the loaded ledger, multi-month billing and the full run."""
