"""Structured Streaming jobs: restartable click totals, their audit ledger and the key-value sink."""
