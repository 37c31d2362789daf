"""DataFrame transformations.

Unless documented otherwise, operators that take `telemetry` skip rows with no timestamp or country.
`region_map` must have parsed ids, as returned by `Tables.region_map` and `scan_region_map`.
"""
