"""Fault injection for simulating a job failure during a table commit."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from netlapse.sources.paths import SharedPath

FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopped_at_commit(number=1, saved=False):
    """Inject a failure at table commit `number` (1-based) and assert that the block raises it.

    The failure occurs just after the commit is written if `saved` is true, otherwise just before.
    """
    original_create_text = SharedPath.create_text
    commit_paths = []

    def create_text_with_failure(path, text):
        commit_paths.append(path)
        if len(commit_paths) != number or saved:
            original_create_text(path, text)
        if len(commit_paths) == number:
            raise RuntimeError(FAILURE_MESSAGE)

    with patch.object(
        SharedPath, "create_text", create_text_with_failure
    ), pytest.raises(match=FAILURE_MESSAGE):
        yield
