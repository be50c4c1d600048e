"""Spark-native lending-risk analytics.

Reads the raw feeds of a retail lender, keeps the current record per key, builds bureau,
repayment-behaviour, cash-flow and application features, labels defaults, trains and validates
probability-of-default models with Spark ML, turns probabilities into scores and risk bands, and
monitors the portfolio and the model.  Every job is a function of DataFrames, planned by Catalyst.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
