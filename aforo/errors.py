"""Exceptions that abort a load."""


class LoadError(Exception):
    """A load was rejected or could not be verified."""


class EmptyExtract(LoadError):
    """The source returned no records."""


class MissingColumns(LoadError):
    """The input is missing columns required by the target."""

    def __init__(self, target: str, columns: list[str]):
        super().__init__(
            f"{target} needs columns that the input lacks: {', '.join(columns)}"
        )
        self.columns = columns


class ConstraintViolation(LoadError):
    """Rows violate a key, not-null or length constraint of the target."""


class CountMismatch(LoadError):
    """A table's row count does not match the expected count after a load."""

    def __init__(self, target: str, expected: int, actual: int):
        super().__init__(
            f"{target} holds {actual} rows after a load that should leave {expected}"
        )


class DownloadFailed(LoadError):
    """A request failed after all retries."""


class IncompleteTable(LoadError):
    """The last load of a table failed partway through or is still running."""

    def __init__(self, table: str):
        super().__init__(
            f"The last load of {table} has not finished; load the table again"
        )
