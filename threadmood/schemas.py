"""Column names and declared schemas of the tables that the library reads and writes."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()

# Output columns of each sentiment model, in score file column order.
MODEL_METRICS = {
    "classifier": ("flair",),
    "polarity": ("tb_polarity", "tb_subjectivity"),
    "valence": ("vader_pos", "vader_neg", "vader_neu", "vader_compound"),
}
METRICS = tuple(
    metric for model_metrics in MODEL_METRICS.values() for metric in model_metrics
)

# One signed score per model, in [-1, 1]. All other metrics are in [0, 1].
HEADLINE_METRICS = ("flair", "tb_polarity", "vader_compound")


def build_schema(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``parts`` followed by ``columns``, all nullable."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema``, filling missing ones with null."""
    existing_cols = set(df.columns)
    exprs = {
        name: f"`{name}`" if name in existing_cols else "NULL" for name in schema.names
    }
    return df.selectExpr(
        [
            f"CAST({exprs[f.name]} AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        ]
    )


def build_aggregate_schema(metrics: tuple[str, ...]) -> StructType:
    """Build a schema with ``<metric>_mean`` and ``<metric>_count`` columns for each metric."""
    return build_schema(
        *(build_schema(**{f"{m}_mean": DOUBLE, f"{m}_count": LONG}) for m in metrics)
    )


# ``score`` is the post's vote total, not a sentiment score.
_POST_FIELDS = build_schema(
    id=STRING,
    title=STRING,
    selftext=STRING,
    url=STRING,
    author=STRING,
    score=LONG,
    created_utc=DOUBLE,
    num_comments=LONG,
    permalink=STRING,
)

# A post from a forum listing, and the archive, which has one row per fetch of a post.
LISTING = build_schema(_POST_FIELDS, link_flair_text=STRING, community=STRING)
ARCHIVE = build_schema(build_schema(fetch_id=LONG), LISTING, fetched_at=TIMESTAMP)

# Archives loaded by this library are partitioned by UTC post date.
ARCHIVE_PARTITION = "posted_on"

# The posts CSV. Here ``flair`` is the post's tag, not the classifier's score.
POSTS = build_schema(_POST_FIELDS, flair=STRING, publish_date=TIMESTAMP)
COMMUNITY_POSTS = build_schema(build_schema(community=STRING), POSTS)

# The scores CSV, and the log of scoring runs, where ``seq`` increases in append order.
SCORES = build_schema(timestamp=TIMESTAMP, **dict.fromkeys(METRICS, DOUBLE))
HISTORY = build_schema(
    build_schema(
        seq=LONG, run_id=LONG, scored_at=TIMESTAMP, community=STRING, id=STRING
    ),
    SCORES,
)

BUCKETS = build_schema(build_schema(bucket=TIMESTAMP), build_aggregate_schema(METRICS))
COMMUNITY_BUCKETS = build_schema(build_schema(community=STRING), BUCKETS)

LISTING_LINES = build_schema(line_id=LONG, file_name=STRING, payload=STRING)
POST_FILES = build_schema(
    file_id=LONG, community=STRING, written_at=TIMESTAMP, content=STRING
)
SCORE_FILES = build_schema(file_id=LONG, community=STRING, content=STRING)
CLASSIFIER_OUTPUTS = build_schema(
    output_id=LONG,
    id=STRING,
    model_version=STRING,
    answers=ArrayType(build_schema(label=STRING, confidence=DOUBLE)),
)
POST_LABELS = build_schema(id=STRING, label=STRING)
REQUESTS = build_schema(
    request_id=LONG,
    community=STRING,
    search_query=STRING,
    start_date=TIMESTAMP,
    end_date=TIMESTAMP,
    max_posts=LONG,
)
LEXICON = build_schema(
    word=STRING, valence=DOUBLE, polarity=DOUBLE, subjectivity=DOUBLE
)
MODIFIERS = build_schema(word=STRING, kind=STRING)
WORD_WEIGHTS = build_schema(word=STRING, weight=DOUBLE)

# The tables in a data directory, each stored as ``<name>.parquet``.
TABLES = {
    "submissions": ARCHIVE,
    "score_history": HISTORY,
    "listing_lines": LISTING_LINES,
    "post_files": POST_FILES,
    "score_files": SCORE_FILES,
    "classifier_outputs": CLASSIFIER_OUTPUTS,
    "post_labels": POST_LABELS,
    "collect_requests": REQUESTS,
    "lexicon": LEXICON,
    "modifiers": MODIFIERS,
    "word_weights": WORD_WEIGHTS,
}
