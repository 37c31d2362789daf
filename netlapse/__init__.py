"""Country and region outage series from city-level connectivity telemetry, on Spark."""

__version__ = "0.2.0"
