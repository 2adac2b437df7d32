"""Fault injection helpers for simulating job crashes."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from querytrail.sources.stored_table import StoredTable


class SimulatedCrash(BaseException):
    """A simulated process crash. Unlike a sink failure, it must not be caught by any job."""


@contextmanager
def dying_before_commit(table_path: str, error: type[BaseException] = SimulatedCrash):
    """Inject and expect a crash after a table's files are written but before the commit."""
    original_commit = StoredTable.commit

    def commit_or_raise(table, *args, **kwargs):
        if table.path.endswith(table_path):
            raise error("died before the commit")
        original_commit(table, *args, **kwargs)

    with patch.object(StoredTable, "commit", commit_or_raise):
        with pytest.raises(BaseException, match="died before the commit"):
            yield
