"""Copy-on-write merges on ``row_id`` that rewrite only the affected files of a dataset."""

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright
from pyspark.sql.types import StructType

from coldframe.operators.joins import filter_to_key_range
from coldframe.sources.dataset import Dataset, Snapshot
from coldframe.sources.frames import from_rows

# Match files on buckets of 2 ** 6 consecutive IDs, making the lookup far cheaper than the merge.
RUN_BITS = 6


@dataclass(frozen=True)
class AffectedFiles:
    """The ``names`` and ``rows`` of the files a merge rewrites. ``names=None`` means all files."""

    dataset: Dataset
    base: Snapshot
    names: list[str] | None
    rows: DataFrame

    def replace_by(self, merged_df: DataFrame) -> None:
        """Replace these files with ``merged_df`` in a single commit.

        ``merged_df`` should be range-partitioned by ID so that later merges can skip most files.
        """
        if self.names is None:
            self.dataset.replace(merged_df, self.base)
        else:
            self.dataset.append(merged_df, self.base, self.names)


def find_affected_files(
    dataset: Dataset, schema: StructType, source_df: DataFrame
) -> AffectedFiles:
    """Find the files that share an ID bucket with ``source_df``, which should be materialized.

    Only IDs are read, and only from row groups that overlap the source ID range.
    """
    spark, base = dataset.spark, dataset.snapshot()
    dataset.require_schema(base, schema)
    if base.schema is None:
        return AffectedFiles(dataset, base, None, from_rows(spark, [], schema))
    target_df = spark.read.schema(schema).parquet(dataset.path)
    id_bucket = shiftright("row_id", RUN_BITS).alias("run")
    matched_df = (
        filter_to_key_range(target_df, source_df, "row_id")
        .select(id_bucket, "_metadata.file_name")
        .distinct()
        .join(source_df.select(id_bucket).distinct(), "run", "left_semi")
    )
    names = [
        unquote(name) for (name,) in matched_df.select("file_name").distinct().collect()
    ]
    if len(names) == len(target_df._jdf.inputFiles()):
        return AffectedFiles(dataset, base, None, target_df)
    paths = (f"{dataset.path}/{name}" for name in names)
    return AffectedFiles(
        dataset, base, names, spark.read.schema(schema).parquet(*paths)
    )
