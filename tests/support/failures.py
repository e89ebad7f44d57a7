"""Inject a job failure after a table's files are written but before they are committed."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from flowtrace.sources.files import HadoopFileSystem


class SimulatedFailure(Exception):
    pass


@contextmanager
def stop_before_commit(table: str, commits_allowed: int = 0) -> Iterator[None]:
    original_create_json = HadoopFileSystem.create_json
    commit_counter = count()

    def create_json_or_fail(fs: HadoopFileSystem, path: str, content: object) -> None:
        if f"/{table}/commits/" in path and next(commit_counter) >= commits_allowed:
            raise SimulatedFailure(f"stopped before a commit to {table}")
        original_create_json(fs, path, content)

    with patch.object(HadoopFileSystem, "create_json", create_json_or_fail):
        yield
