"""Custom exceptions raised by the library."""


class StrongroomError(Exception):
    """Base class for all Strongroom exceptions."""


class SchemaMismatchError(StrongroomError, ValueError):
    """The source columns cannot be mapped to the target schema."""


class InvalidSpecError(StrongroomError, ValueError):
    """A load specification or specification file is invalid."""


class AmbiguousBatchError(StrongroomError):
    """A batch has multiple rows for a key whose current row it would change, so the next version is undefined."""


class TableStateError(StrongroomError):
    """A table is missing, exists already, or was changed by another writer."""


class FlowError(StrongroomError):
    """One or more loads in a flow failed. The remaining loads were still attempted."""
