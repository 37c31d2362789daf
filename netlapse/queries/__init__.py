"""Ready-made jobs and reports, each a function of a session and the folder with the tables.

A query that has a fixed result is followed by DuckDB SQL that states it independently.
"""
