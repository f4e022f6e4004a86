"""Transformations of readings, forecasts and decisions. They take and return DataFrames and write no outputs."""
