"""Write job outputs as Parquet or as CSV that round-trips losslessly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from threadmood.sources.commits import recover, swap_in
from threadmood.sources.csv_file import CsvFile
from threadmood.sources.csv_records import Records
from threadmood.sources.loose_files import CSV_DIALECT


def _overwrite(spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
    """Save to ``path``, replacing previous job output. Raise if it contains unrelated files."""
    target = recover(spark, path)
    if not target.holds_only("{part-*,*=*}"):
        raise FileExistsError(
            f"{path} holds files that are not an earlier result of a job."
        )
    if target.has_data():
        swap_in(spark, path, writer.save)
    else:
        writer.mode("append").save(path)


def write_csv(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite a folder of CSV files with headers, or a single file if the path ends in ``.csv``.

    Sort order is preserved within and across files.
    """
    spark = rows.sparkSession
    if path.endswith(".csv") and not (partition_by or recover(spark, path).is_folder()):
        CsvFile(spark, path).replace(Records.of(rows))
        return
    writer = rows.write.format("csv").options(**CSV_DIALECT, lineSep="\n")
    _overwrite(spark, writer.partitionBy(*partition_by), path)


def write_posts_csv(
    posts: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Like ``write_csv``, but avoid scientific notation for whole-second ``created_utc`` values."""
    epoch = F.col("created_utc")
    fixed_point = F.when(
        epoch == F.rint(epoch), F.concat(epoch.cast("long"), F.lit(".0"))
    )
    formatted = F.coalesce(fixed_point, epoch.cast("string"))
    write_csv(posts.withColumn("created_utc", formatted), path, partition_by)


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet folder and return the rows read back from storage."""
    spark = rows.sparkSession
    _overwrite(spark, rows.write.format("parquet").partitionBy(*partition_by), path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def sort_for_write(
    rows: DataFrame, partition_col: str, *order_by: Column | str
) -> DataFrame:
    """Repartition and sort so that a partitioned write produces few files at full parallelism.

    Range partitioning by ``partition_col`` and ``order_by`` keeps small partitions together and
    splits large ones. It samples the input first, so ``rows`` should be cached or materialized.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    return rows.repartitionByRange(
        num_partitions, partition_col, *order_by
    ).sortWithinPartitions(partition_col, *order_by)
