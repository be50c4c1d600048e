"""Column expressions: flags, rounding, status ladders, score scaling and risk bands."""
