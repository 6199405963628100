"""Deterministic models trained on past picks and KPI history."""
