"""Exceptions raised when input violates a job's preconditions."""

from collections.abc import Iterable


class FleetCensusError(Exception):
    """Base class of the errors raised by this library."""


class ConfigurationError(FleetCensusError):
    """The Spark session is missing a required setting."""


class MissingColumnsError(FleetCensusError):
    """A table is missing required columns."""

    def __init__(self, missing: Iterable[str], present: Iterable[str]):
        self.missing = list(missing)
        super().__init__(
            f"missing columns {self.missing}; the table has {list(present)}"
        )


class DimensionError(FleetCensusError):
    """The state lookup or the maker rules cannot be applied."""


class ModelContractError(FleetCensusError):
    """A model name still contains the name of its maker."""


class SnapshotExistsError(FleetCensusError):
    """A write targeted a snapshot that already exists."""


class UnknownSnapshotError(FleetCensusError):
    """The requested snapshot does not exist."""


class EmptySnapshotError(FleetCensusError):
    """A snapshot has no rows after conforming."""


class PublishError(FleetCensusError):
    """Gold failed validation, or the serving database does not match the published data."""
