"""Exceptions raised during loads."""


class ConfigNotFoundError(LookupError):
    """The control table has no usable active row for a source."""


class SourceError(ValueError):
    """A source cannot be read. ``status`` is the status code shown in run reports."""

    status = "FAILED"


class BlankPathError(SourceError):
    """A control row has a blank source path."""

    status = "BLANK_PATH"


class UnsupportedSourceTypeError(SourceError):
    """There is no reader for a control row's source type."""

    status = "UNSUPPORTED_TYPE"


class NoFilesError(SourceError):
    """A path contains no files to read."""

    status = "NO_FILES"


class NoMappingsError(SourceError):
    """A source has no mapping path, or the path contains no usable mapping file."""

    status = "NO_MAPPING"


class MappingError(ValueError):
    """A mapping document is unreadable or incompatible with the input data."""


class SchemaMismatchError(ValueError):
    """The input columns or types do not match the target table's schema."""


class UnknownHookError(LookupError):
    """A control row references a hook that the caller has not registered."""


class QualityGateError(ValueError):
    """A feed's fraction of valid rows is below its data quality threshold."""


class RunFailedError(RuntimeError):
    """At least one part of a run failed, and the caller chose to treat failures as fatal."""


class TooManyRowsError(RuntimeError):
    """A dataset that must be small, such as configuration, exceeds its row limit."""


def get_error_status(error: Exception) -> str:
    """Return the run report status code for a load that failed with ``error``."""
    return error.status if isinstance(error, SourceError) else "FAILED"


def get_error_message(error: Exception) -> str:
    """Return a non-empty error message for a run report, with JVM stack frames removed."""
    lines = [line for line in str(error).splitlines() if not line.startswith("\t")]
    return " ".join(lines) or repr(error)
