"""Statistical models for telemetry and its derived time series."""
