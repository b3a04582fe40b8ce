"""A flat Parquet directory with transactional writes, compatible with any Parquet reader.

The directory contains only the current data files. An overwrite swaps the whole directory (see
:mod:`coldframe.sources.swaps`). An incremental change is staged in the swap area, logged in
``_commits``, and only then moved into place. The next job to open the dataset rolls any pending
commit forward, so an interrupted write is all-or-nothing. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coldframe.sources import files
from coldframe.sources.files import RecordLog
from coldframe.sources.frames import from_rows
from coldframe.sources.swaps import SwapArea

# Any other hidden entry (e.g. a streaming log or checkpoint) means another job owns the directory.
_IGNORED_PREFIXES = (".", "_SUCCESS", "_temporary", "_commits")


@dataclass(frozen=True)
class Snapshot:
    """The state of a dataset as of commit ``number``.

    ``notes`` holds metadata that is committed atomically with the data and carried forward.
    """

    number: int = 0
    schema: StructType | None = None
    notes: dict = field(default_factory=dict)


class Dataset:
    """The dataset at ``path``. Pre-existing plain Parquet files are treated as snapshot 0."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.annex = SwapArea(spark, path)
        self._commits = RecordLog(spark, f"{self.path}/_commits")

    def has_commits(self) -> bool:
        """Return whether the dataset has a commit log, unlike a plain Parquet directory."""
        self.annex.settle()
        return self._commits.last_number() > 0

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. Its schema is None if the dataset does not exist yet."""
        self.annex.settle()
        if record := self._commits.latest():
            self._carry_out(record)
            schema = StructType.fromJson(record["schema"])
            return Snapshot(record["number"], schema, record["notes"])
        names = files.list_dir(self.spark, self.path)
        data_files = [name for name in names if not name.startswith(_IGNORED_PREFIXES)]
        if unexpected := [name for name in data_files if not name.endswith(".parquet")]:
            example = min(unexpected, key=lambda name: name.startswith("_"))
            raise ValueError(
                f"{self.path} holds {example}; a dataset starts as a flat folder"
            )
        if data_files:
            return Snapshot(
                0, self.spark.read.parquet(f"{self.path}/{data_files[0]}").schema
            )
        return Snapshot()

    def read(self, if_absent: StructType | None = None) -> DataFrame:
        """Read the current rows. A missing dataset reads as empty given an ``if_absent`` schema."""
        if schema := self.snapshot().schema:
            return self.spark.read.schema(schema).parquet(self.path)
        if if_absent is None:
            raise FileNotFoundError(f"there is no dataset at {self.path}")
        return from_rows(self.spark, [], if_absent)

    def replace(self, df: DataFrame, base: Snapshot | None = None) -> None:
        """Overwrite the dataset with ``df``, which may be derived from the snapshot ``base``."""
        base = base or self.snapshot()
        with self.annex.drafting() as staging_dir:
            df.write.parquet(staging_dir)
            self.commit(base, df.schema, staging_dir, None)

    def append(
        self, df: DataFrame, base: Snapshot, replacing: Sequence[str] = (), **notes
    ) -> None:
        """Append rows that are new relative to ``base``, optionally replacing existing files."""
        self.require_schema(base, df.schema)
        with self.annex.drafting() as staging_dir:
            df.write.parquet(staging_dir)
            self.commit(base, base.schema or df.schema, staging_dir, replacing, **notes)

    def commit(
        self,
        base: Snapshot,
        schema: StructType,
        staging_dir: str,
        replacing: Sequence[str] | None,
        **notes,
    ) -> None:
        """Commit staged files in place of those in ``replacing``, or of all files if it is None.

        Fails if another job has changed the dataset since ``base``.
        """
        last_number = self._commits.last_number()
        if self.snapshot().number != base.number:
            raise FileExistsError(f"{self.path} was changed by another job")
        notes = base.notes | notes
        record = {
            "number": base.number + 1,
            "schema": schema.jsonValue(),
            "notes": notes,
        }
        if replacing is None or base.schema is None:
            RecordLog(self.spark, f"{staging_dir}/_commits").write(1, record)
            self.annex.swap_in(staging_dir)
        else:
            record |= {
                "change": self.annex.accept(staging_dir),
                "replacing": list(replacing),
            }
            self._commits.write(last_number + 1, record)
            self._carry_out(record)

    def require_schema(self, base: Snapshot, schema: StructType) -> None:
        """Raise if the column names and types in ``schema`` differ from those of ``base``."""
        expected, actual = (
            {f.simpleString() for f in s} for s in (base.schema or schema, schema)
        )
        if expected != actual:
            raise ValueError(
                f"{self.path} has the columns {sorted(expected)}, not {sorted(actual)}"
            )

    def write_side_table(self, df: DataFrame) -> str:
        """Write metadata too large for ``notes`` and return a table name to store there instead."""
        name = f"tables/{uuid.uuid4().hex}"
        df.write.parquet(f"{self.annex.path}/{name}")
        return name

    def read_side_table(self, name: str, schema: str) -> DataFrame:
        """Read a table written by :meth:`write_side_table`."""
        return self.spark.read.schema(schema).parquet(f"{self.annex.path}/{name}")

    def _carry_out(self, record: dict) -> None:
        """Roll a logged commit forward by completing its pending file moves."""
        if "change" not in record:
            return
        change_dir = self.annex.change(record["change"])
        names = files.list_dir(self.spark, f"{change_dir}/new")
        if pending_files := [name for name in names if name.endswith(".parquet")]:
            for name in record["replacing"]:
                files.move_if_present(
                    self.spark, f"{self.path}/{name}", f"{change_dir}/old/{name}"
                )
            for name in pending_files:
                files.move_if_present(
                    self.spark, f"{change_dir}/new/{name}", f"{self.path}/{name}"
                )
