"""Incremental exact deduplication of documents, using Structured Streaming state."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadmood.llm.columns import ascii_lower, null_to_empty
from threadmood.llm.joins import broadcast_if_small, salted_join
from threadmood.operators.lookup import Lookup
from threadmood.session import clone_session
from threadmood.sources.files import Location
from threadmood.streaming.job import StreamingJob

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
# Keep state on disk, with one small memory budget shared by all state stores on an executor.
STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.maxMemoryUsageMB": "256",
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
}

# The number of bits in a Spark bitmap.
_BITMAP_ROWS = 32_768

_DOCUMENT_SCHEMA = "doc_id long, text string"
_LOCATOR_TYPE = "struct<file: string, row: long>"
_ARRIVAL_SCHEMA = (
    f"doc_id long, locator {_LOCATOR_TYPE}, digest binary, arrived timestamp"
)
_DECISION_SCHEMA = (
    f"doc_id long, locator {_LOCATOR_TYPE}, digest binary, "
    f"original_id long, original_locator {_LOCATOR_TYPE}, batch long"
)
# A check verifies digest matches up to a batch. It writes one row per collision plus a marker row.
_CHECK_SCHEMA = f"batch long, locator {_LOCATOR_TYPE}, differing_text string"


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of a text's UTF-8 bytes."""
    return F.unhex(F.sha2(text, 256))


class ExactDeduplicator(StreamingJob):
    """Maps each document in a growing set of Parquet files to the first one with the same text.

    One stream hashes each new document once and appends it to a ledger. A second keeps non-expiring
    state per digest: the id of its first occurrence (the *original*) and a locator (file and row).
    Documents that match a known digest are then read back by locator and compared in full with
    their originals, regardless of length. One verification pass covers all batches of a catch-up
    run, so no file is read a third time. Texts whose digests merely collide are never merged.
    No text is stored in the state, and only DataFrame operations run on the executors.

    Files must not be moved or modified once processed. Null text is treated as empty. Each row is
    a separate document, even if its id is null or duplicated; other columns are ignored.

    Args:
        source: a Parquet file or directory with ``doc_id`` and ``text`` columns.
        folder: the directory where state and decisions are persisted between runs.
        normalize: the normalization applied to texts before hashing and comparison.
        digest: computes a binary digest of a normalized text.
        batch_bytes: the approximate maximum input size per micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        normalize: Callable[[Column], Column] = ascii_lower,
        digest: Callable[[Column], Column] = sha256,
        batch_bytes: int = 64 * 1024**3,
    ):
        super().__init__(spark, folder)
        self.source = source.rstrip("/")
        self.decisions = self._table("decisions", StructType.fromDDL(_DECISION_SCHEMA))
        self.checks = self._table("checks", StructType.fromDDL(_CHECK_SCHEMA))
        self._text = normalize(null_to_empty("text"))
        self._digest = digest
        self._batch_bytes = batch_bytes

    def catch_up(self) -> "ExactDeduplicator":
        """Process the files added since the last run."""
        spark = clone_session(self.spark, STATE_SETTINGS)

        def read_stream(path: str, schema: str) -> DataFrame:
            reader = spark.readStream.schema(schema).option(
                "maxBytesPerTrigger", self._batch_bytes
            )
            # By default, a file stream ignores files over a week older than the newest it has seen.
            return reader.option("maxFileAge", "36500d").parquet(path)

        new_docs = read_stream(self._source_pattern(), _DOCUMENT_SCHEMA).select(
            "doc_id",
            _locator(),
            self._digest(self._text).alias("digest"),
            F.current_timestamp().alias("arrived"),
        )
        ledger_path = f"{self.folder}/ledger"
        writer = new_docs.writeStream.trigger(availableNow=True)
        writer.start(
            ledger_path, "parquet", checkpointLocation=f"{ledger_path}-progress"
        ).awaitTermination()
        self.start(read_stream(ledger_path, _ARRIVAL_SCHEMA)).awaitTermination()
        self._check_hits()
        return self

    def plan(self, ledger: DataFrame) -> DataFrame:
        """Union a batch's new documents with the aggregation state for their digests."""
        original = F.min(F.struct("arrived", "doc_id", "locator")).alias("original")
        return ledger.unionByName(
            ledger.groupBy("digest").agg(original), allowMissingColumns=True
        )

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        """Append each new document and its original to the decisions table."""
        state = batch_df.filter(F.col("original").isNotNull()).select(
            "digest",
            F.col("original.doc_id").alias("original_id"),
            F.col("original.locator").alias("original_locator"),
        )
        new_docs = batch_df.filter(F.col("original").isNull()).select(
            "doc_id", "locator", "digest"
        )
        batch_id = F.lit(int(label.rpartition("_")[2]))
        matched = salted_join(new_docs, state, "digest", "locator")
        self.decisions.append(matched.withColumn("batch", batch_id), label)

    def result(self) -> DataFrame:
        """Return one row per document from completed catch-up runs; none for an empty source.

        Exactly one row per duplicate group is marked ``kept``: the one with the largest id. Null
        ids sort lowest, and the larger locator breaks ties.

        Returns:
            ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``locator``.
        """
        group_key = F.struct("original_locator", "differing_text").alias("group")
        checks = self.checks.read()
        collisions = broadcast_if_small(checks.drop("batch").dropna(subset="locator"))
        members = (
            self.decisions.read()
            .filter(F.col("batch") <= _get_last_batch_id(checks))
            .join(collisions, "locator", "left")
            .select("doc_id", "locator", "digest", group_key)
        )
        groups = members.groupBy("group").agg(
            F.max(F.struct("doc_id", "locator")).alias("keeper"),
            F.count("*").alias("group_size"),
        )
        return salted_join(members, groups, "group", "locator").select(
            "doc_id",
            F.col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (F.col("locator") == F.col("keeper.locator")).alias("kept"),
            "digest",
            "locator",
        )

    def _check_hits(self) -> None:
        """Verify all digest matches since the last check, including those from a crashed run."""
        decisions = self.decisions.read()
        checked_batch_id = _get_last_batch_id(self.checks.read())
        last_batch_id = _get_last_batch_id(decisions)
        if last_batch_id > checked_batch_id:
            matches = decisions.filter(F.col("batch") > checked_batch_id).filter(
                "locator != original_locator"
            )
            check_rows = self._differing(matches).unionByName(
                self.spark.range(1), allowMissingColumns=True
            )
            self.checks.append(check_rows.withColumn("batch", F.lit(last_batch_id)))

    def _differing(self, matches: DataFrame) -> DataFrame:
        """Return ``locator`` and ``differing_text`` for matches that differ from their original."""
        texts = self._texts_at(matches)
        # Grouping by text compares every byte and combines duplicates map-side, before the shuffle.
        unmatched = (
            texts.groupBy("text")
            .agg(F.bool_or("is_original").alias("known"))
            .filter("!known")
        )
        collisions = (
            texts.limit(0) if unmatched.isEmpty() else texts.join(unmatched, "text")
        )
        return collisions.select("locator", F.col("text").alias("differing_text"))

    def _texts_at(self, matches: DataFrame) -> DataFrame:
        """Read ``locator``, ``text`` and ``is_original`` for digest matches and their originals.

        Locators are joined to the scan as bitmaps (one bit per row), so no other text is shuffled.
        """
        row_index = F.col("locator.row")
        span = F.struct("locator.file", F.floor(row_index / _BITMAP_ROWS))
        bit_position = row_index % _BITMAP_ROWS
        locators = matches.select("locator", F.lit(False).alias("is_original")).union(
            matches.select("original_locator", F.lit(True))
        )
        bitmaps = locators.groupBy(span.alias("span")).agg(
            F.bitmap_construct_agg(bit_position).alias("wanted"),
            F.bitmap_construct_agg(F.when(F.col("is_original"), bit_position)).alias(
                "originals"
            ),
        )

        def is_bit_set(bitmap_col: str) -> Column:
            byte = F.col(bitmap_col).substr(
                (F.floor(bit_position / 8) + 1).cast("int"), F.lit(1)
            )
            return (
                F.getbit(
                    F.conv(F.hex(byte), 16, 10).cast("int"),
                    (bit_position % 8).cast("int"),
                )
                == 1
            )

        # Collects at most one path per input file, like the file listing Spark keeps for any scan.
        file_paths = [
            path for (path,) in bitmaps.select("span.file").distinct().collect()
        ]
        source_df = self.spark.read.schema(_DOCUMENT_SCHEMA).parquet(self.source)
        texts = source_df.filter(F.col("_metadata.file_path").isin(file_paths)).select(
            _locator(), "text"
        )
        return (
            Lookup.measure(bitmaps, "span")
            .join(texts.withColumn("span", span), ["locator"])
            .filter(is_bit_set("wanted"))
            .select(
                "locator",
                self._text.alias("text"),
                is_bit_set("originals").alias("is_original"),
            )
        )

    def _source_pattern(self) -> str:
        """Return the source as a directory or glob, since file streams reject plain file paths."""
        if not Location(self.spark.sparkContext, self.source).is_file():
            return self.source
        return f"{self.source[:-1]}[{self.source[-1]}]"


def _get_last_batch_id(df: DataFrame) -> int:
    return df.agg(F.coalesce(F.max("batch"), F.lit(-1))).first()[0]


def _locator() -> Column:
    file_path = F.col("_metadata.file_path")
    row_index = F.col("_metadata.row_index")
    return F.struct(file_path.alias("file"), row_index.alias("row")).alias("locator")
