"""Inject failures at specific table commits to simulate a node crash."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest import mock

import pytest

from stakeline.sources.tables import Table


@contextmanager
def stopping(commit: int = 1, after: bool = False) -> Iterator[None]:
    """Inject a failure just before (or ``after``) the n-th commit and assert the block raises."""
    original_commit: Callable = Table._commit
    commit_count = 0

    def failing_commit(table: Table, *args) -> None:
        nonlocal commit_count
        commit_count += 1
        if after or commit_count != commit:
            original_commit(table, *args)
        if commit_count == commit:
            raise RuntimeError("stopped on purpose")

    with mock.patch.object(Table, "_commit", failing_commit):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
