"""Exact per-group operations that stay distributed under heavy data skew."""
