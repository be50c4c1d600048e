"""Streaming jobs: incremental upserts, the repayment bounce monitor and application scoring."""
