"""DataFrame-to-DataFrame steps: dedup, cleaning, storage checks, reports and analytics."""
