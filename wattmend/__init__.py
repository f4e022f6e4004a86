"""Repair, forecast and act on hourly energy telemetry with Apache Spark."""

from wattmend.errors import InvalidInput
from wattmend.panel import Panel

__all__ = ["InvalidInput", "Panel"]
