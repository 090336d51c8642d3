"""Merging the small files that monthly refreshes leave in the stored tables.

Every refresh adds a folder of its own to each table. Merging writes the rows of
all folders with small files to one new folder, and one entry in the tables'
record then puts it in their place. Until that entry is written, readers see the
old files and a stopped merge has changed nothing. Old files stay where they are,
so readers that started before finish on them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from consentlake import schemas
from consentlake.plans.increments import add_to_record, recorded, table_folders

SMALL_BYTES = 128 << 20


def data_files(spark: SparkSession, folder: str) -> list[int]:
    """The sizes of a folder's data files in bytes."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    listed = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    return [f.getLen() for f in listed if not f.getPath().getName().startswith(("_", "."))]


def merge_table(spark: SparkSession, root: str, name: str, small_bytes: int = SMALL_BYTES) -> None:
    """Merge a table's small files, unless there is at most one.

    New files hold about twice ``small_bytes``, or all there is if that is less. So of
    any two files of the table at least one is not small.
    """
    folders = {path: data_files(spark, path) for path in table_folders(name, recorded(spark, root))}
    small = {path: sizes for path, sizes in folders.items() if min(sizes, default=0) < small_bytes}
    if sum(size < small_bytes for sizes in small.values() for size in sizes) < 2:
        return
    merged = f"{root}/{name}/merged-{uuid.uuid4().hex[:12]}"
    files = max(1, sum(map(sum, small.values())) // (2 * small_bytes))
    spark.read.schema(schemas.stored_schema(name)).parquet(*small).repartition(files).write.parquet(merged)
    rows = spark.read.parquet(merged).count()
    add_to_record(spark, root, [(None, name, merged, rows, list(small))])


def merge_small_files(spark: SparkSession, root: str, small_bytes: int = SMALL_BYTES) -> DataFrame:
    """Merge the small files of all eight tables; ``table_name, rows, files_before, files_after``."""
    report = []
    for name in schemas.TABLE_NAMES:

        def files() -> int:
            return sum(len(data_files(spark, path)) for path in table_folders(name, recorded(spark, root)))

        before = files()
        merge_table(spark, root, name, small_bytes)
        folders = table_folders(name, recorded(spark, root))
        rows = spark.read.schema(schemas.stored_schema(name)).parquet(*folders).count() if folders else 0
        report.append((name, rows, before, files()))
    return spark.createDataFrame(report, "table_name string, rows long, files_before long, files_after long")
