"""I/O for telemetry datasets, job outputs, stored tables and scratch space."""
