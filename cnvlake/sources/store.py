"""Crash-safe updates for tables stored as plain directories that any tool can read.

New data is first written in full to a hidden staging directory next to the table, so a failed job leaves
the table unchanged. The commit then renames it into place and moves the data it replaces to a backup at
`<parent>/_history/<table>/<change>/previous`. The renames are recorded in a write-ahead journal; if they
are interrupted, the next reader or writer completes them. This module never deletes data.

Each table supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from cnvlake.sources.files import Location


def publish(spark: SparkSession, path: str, write: Callable[[str], None]) -> str | None:
    """Call `write` with a staging path, then move the result to `path`.

    Return the backup path of the previous data, or None if `path` did not exist.
    """
    txn = _TableTransaction(spark, path)
    write(str(txn.new))
    if not txn.table.exists():
        txn.new.move_to(txn.table)
        return None
    txn.commit(retire=[""], install=[""])
    return str(txn.previous)


def replace_folders(
    spark: SparkSession,
    path: str,
    old_dirs: list[str],
    new_dir: str,
    write: Callable[[str], None],
) -> None:
    """Stage the subdirectory `new_dir` with `write`, then commit it to the table in place of `old_dirs`."""
    txn = _TableTransaction(spark, path)
    write(str(txn.new / new_dir))
    txn.commit(retire=old_dirs, install=[new_dir])


def replace_files(
    spark: SparkSession, path: str, old_files: list[str], write: Callable[[str], None]
) -> str | None:
    """Stage new files with `write`, then commit them to the table in place of `old_files`.

    Return the backup path of the replaced files, or None if there were none.
    """
    txn = _TableTransaction(spark, path)
    write(str(txn.new))
    txn.commit(
        old_files,
        install=txn.new.names_below(
            file for file, _, _ in (txn.new / "*").data_files()
        ),
    )
    return str(txn.previous) if old_files else None


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Publish a single small text file."""
    publish(
        spark, path, lambda staging_path: Location(spark, staging_path).write_text(text)
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a path or glob pattern matches anything, after recovering any interrupted commit."""
    table = Location(spark, path)
    recover(table)
    return table.matches_anything()


def recover(table: Location) -> None:
    """Replay the journaled renames of a pending commit, if there is one."""
    journal = _history(table) / "pending.json"
    if not journal.exists():
        return
    record = json.loads(journal.read_text())
    txn_dir = _history(table) / record["change"]
    moves = [(table / name, txn_dir / f"previous/{name}") for name in record["retire"]]
    moves += [(txn_dir / f"new/{name}", table / name) for name in record["install"]]
    for source, target in [*moves, (journal, txn_dir / "applied.json")]:
        try:
            source.move_to(target)
        except OSError:
            # The rename may already have been applied, before the interruption or by a concurrent recovery.
            if not target.exists():
                raise


def _history(table: Location) -> Location:
    return table.parent / f"_history/{table.name}"


class _TableTransaction:
    """A single table update, with its own directory in the table's history."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Location(spark, path)
        recover(self.table)
        self._folder = (
            _history(self.table)
            / f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        )
        self.new = self.table.parent / f".{self.table.name}.{self._folder.name}"
        self.previous = self._folder / "previous"

    def commit(self, retire: list[str], install: list[str]) -> None:
        """Replace the `retire` paths with the staged `install` paths; an empty string means the whole table."""
        self.new.move_to(self._folder / "new")
        temp_journal = self._folder / "draft.json"
        temp_journal.write_text(
            json.dumps(
                {"change": self._folder.name, "retire": retire, "install": install}
            )
        )
        temp_journal.move_to(_history(self.table) / "pending.json")
        recover(self.table)
