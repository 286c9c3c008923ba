"""Exceptions raised when a job's input is invalid."""


class SchemaError(ValueError):
    """A declared column is missing from the input or has the wrong data type."""


class DataQualityError(ValueError):
    """The input failed a required data quality check."""
