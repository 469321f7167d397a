"""Fault injection helpers that simulate a crash at a chosen point in a load."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from feedworks.warehouse.table import Table


@contextmanager
def catalog_fails(table: Table, after: int = 0) -> Iterator[None]:
    """Allow the first ``after`` catalog changes to ``table``, then raise ``OSError`` on the rest."""
    original_alter = Table._alter
    allowed_calls = iter(range(after))

    def alter_or_fail(self: Table, change: str) -> None:
        if self.name == table.name and next(allowed_calls, None) is None:
            raise OSError("stopped by the test")
        original_alter(self, change)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_alter", alter_or_fail)
        yield


@contextmanager
def stopped_at(table: Table, after: int = 0) -> Iterator[None]:
    """Apply ``catalog_fails`` and assert that the block raises the injected error."""
    with catalog_fails(table, after), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
