"""Tests for stream recovery after a crash between writing a batch and committing its checkpoint.

Subsequent batches contain duplicate and late-arriving rows.
"""

import os
from dataclasses import replace
from pathlib import Path

import pytest

from farmgate import filesystem
from farmgate.sources.tables import Table
from tests.build import frame, quotes
from tests.compare import texts


def test_path_lookups_per_batch_do_not_grow_with_write_history(
    spark, tmp_path, monkeypatch
):
    accessed_paths = []
    original_matches = filesystem.matches
    original_exists = filesystem.exists

    def spy_matches(*args):
        accessed_paths.extend(paths := original_matches(*args))
        return paths

    def spy_exists(session, path):
        accessed_paths.append(path)
        return original_exists(session, path)

    def count_path_lookups(n_prior_writes):
        table = Table(spark, str(tmp_path / str(n_prior_writes)), "id bigint")
        for version in range(1, n_prior_writes + 1):
            write_dir = Path(table.path, f"{version:08d}", f"append_{version}")
            write_dir.mkdir(parents=True)
            (write_dir / "_SUCCESS").touch()
        assert table.append_once(spark.range(1), str(n_prior_writes)) == 0
        accessed_paths.clear()
        assert table.append_once(spark.range(1), "new") == 1
        return len(accessed_paths)

    monkeypatch.setattr(filesystem, "matches", spy_matches)
    monkeypatch.setattr(filesystem, "exists", spy_exists)
    assert 0 < count_path_lookups(200) == count_path_lookups(2)
