"""Reusable DataFrame operators: latest-per-key, running totals, statistics, quality checks, preparation."""
