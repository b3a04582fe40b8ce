"""Crash-safe directory swaps: an interruption leaves either the complete old or new data.

Staged and replaced data is kept in a hidden sibling directory, the *annex*, which readers of the
target do not see. Change ``n`` stages its complete data in ``ANNEX/n/new``, moves the data it
replaces to ``ANNEX/n/old``, and then moves the new data into place. If it is interrupted between
the last two steps, the next reader completes the swap. Old data is never deleted.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from coldframe.sources import files


class SwapArea:
    """Manages swaps of ``path``, or of the partition directories ``depth`` levels below it."""

    def __init__(self, spark: SparkSession, path: str, depth: int = 0):
        self.spark = spark
        self.folder = path.rstrip("/")
        self.depth = depth
        parent, slash, name = self.folder.rpartition("/")
        self.path = f"{parent}{slash}_{name.replace('=', '%3D')}.annex"

    def change(self, change_id: int) -> str:
        """Return the directory of the given change."""
        return f"{self.path}/{change_id:010d}"

    def last_change(self) -> int:
        """Return the sequence number of the latest change, or 0 if there is none."""
        return files.find_last_sequence_number(
            self.spark, lambda change_id: f"{self.change(change_id)}/_CHANGE"
        )

    @contextmanager
    def drafting(self) -> Iterator[str]:
        """Yield a staging path, which is removed on exit unless committed with :meth:`accept`."""
        with files.working_folder(self.spark, self.path, "draft") as staging_dir:
            yield f"{staging_dir}/new"

    def accept(self, staging_path: str) -> int:
        """Commit fully written staged data as the next change and return its sequence number."""
        self.settle()
        staging_dir = staging_path.removesuffix("/new")
        change_id = self.last_change() + 1
        # The marker file reserves the sequence number on storage without empty directories.
        fs, marker = files.resolve_hadoop_path(self.spark, f"{staging_dir}/_CHANGE")
        fs.createNewFile(marker)
        files.move(self.spark, staging_dir, self.change(change_id))
        return change_id

    def swap_in(self, staging_path: str) -> None:
        """Commit fully written staged data and swap each of its directories into place."""
        for new_path, current_path, old_path in self._units(self.accept(staging_path)):
            files.move_if_present(self.spark, current_path, old_path)
            files.move_if_present(self.spark, new_path, current_path)

    def settle(self) -> None:
        """Complete an interrupted swap."""
        if not self.depth and files.exists(self.spark, self.folder):
            return
        change_id = self.last_change()
        for new_path, current_path, old_path in (
            self._units(change_id) if change_id else ()
        ):
            if not files.exists(self.spark, current_path) and files.exists(
                self.spark, old_path
            ):
                files.move_if_present(self.spark, new_path, current_path)

    def _units(self, change_id: int) -> list[tuple[str, str, str]]:
        new_root, old_root, subdirs = (
            f"{self.change(change_id)}/new",
            f"{self.change(change_id)}/old",
            [""],
        )
        for _ in range(self.depth):
            children = (
                (subdir, files.list_dir(self.spark, new_root + subdir))
                for subdir in subdirs
            )
            subdirs = [
                f"{subdir}/{name}"
                for subdir, names in children
                for name in names
                if "=" in name
            ]
        return [
            (new_root + subdir, self.folder + subdir, old_root + subdir)
            for subdir in subdirs
        ]
