"""Errors that stop a job before it writes anything."""


class InputError(ValueError):
    """A job's inputs or arguments are invalid."""


class SchemaError(InputError):
    """A required column is missing or has the wrong type."""


class NoCatalogueError(InputError):
    """No stored catalogue response lists the monitored countries."""


class UnknownCountryError(InputError):
    """The requested country is not in the region map."""
