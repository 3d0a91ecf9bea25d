"""Exceptions that abort a run."""

from collections.abc import Collection, Iterable


class DataQualityError(Exception):
    """Raised when a blocking data quality rule fails."""


class NotLoadedError(Exception):
    """Raised when a required table has not been written yet or is stale."""


def validate_names(
    names: Iterable[str], valid_names: Collection[str], kind: str
) -> None:
    """Raise a ``ValueError`` listing the valid choices if any name is unknown."""
    if unknown := [name for name in names if name not in valid_names]:
        raise ValueError(f"Unknown {kind} {unknown}; choose from {list(valid_names)}")
