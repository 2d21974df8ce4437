"""Models trained on ledger data and analyst feedback, each evaluated on held-out data."""
