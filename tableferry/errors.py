"""Exceptions raised by sync jobs."""

from collections.abc import Mapping
from typing import Any


class MissingSettingError(ValueError):
    """A job was started without a required setting."""


class SchemaError(ValueError):
    """Rows or names are incompatible with the target table."""


class IncompleteKeyError(SchemaError):
    """A change record has only part of the primary key, so it could match any number of rows."""


class ConcurrentSyncError(RuntimeError):
    """Another sync committed to the same destination first."""


class TableWriteError(RuntimeError):
    """Some table writes failed. The others succeeded and can still be committed."""

    def __init__(self, failures: Mapping[str, BaseException]):
        super().__init__(f"could not write {', '.join(sorted(failures))}")
        self.failures = dict(failures)


def require_settings(settings: Mapping[str, Any], *names: str) -> None:
    """Raise `MissingSettingError` listing every required setting that is missing or empty."""
    missing = [name for name in names if not settings.get(name)]
    if missing:
        raise MissingSettingError(f"missing required setting: {', '.join(missing)}")
