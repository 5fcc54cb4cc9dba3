"""Queries that run each corpus operator on a full table, with reference SQL for DuckDB.

Each query takes a SparkSession and a directory containing the Parquet tables ``documents``
(doc_id, text, lang, source), ``embeddings`` (vec_id, embedding, label) and ``conversations``
(conv_id, turn, role, text).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.llm.bpe import encode_documents
from threadmood.llm.chat import format_chats
from threadmood.llm.clustering import cluster_vectors, with_inertia
from threadmood.llm.columns import null_to_empty, word_count
from threadmood.llm.exact_dedup import ExactDeduplicator
from threadmood.llm.language_id import identify_languages, train_identifier
from threadmood.llm.language_model import score_documents, train_language_model
from threadmood.llm.line_dedup import dedup_lines
from threadmood.llm.mixing import assign_cyclic_weights, mix_sources
from threadmood.llm.packing import pack_pieces
from threadmood.llm.pii import pseudonymize
from threadmood.llm.quantization import compress_vectors
from threadmood.llm.search import quantize, top_inner_products
from threadmood.llm.simhash import find_near_duplicate_groups
from threadmood.llm.tokenizing import tokenize_into_pieces
from threadmood.llm.vectors import fingerprint
from threadmood.operators.lookup import Lookup
from threadmood.runtime import materialize, new_scratch_path
from threadmood.session import configure

WEIGHT_PERIOD = 3
SEQUENCE_TOKENS = 1024
END_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"

# Spark config that holds the pseudonymization key. Spark redacts configs named "secret" in logs.
PSEUDONYM_KEY_CONF = "spark.threadmood.pseudonyms.secret"
# For demos only: anyone can reverse pseudonyms generated with this key.
PUBLIC_PSEUDONYM_KEY = "public example key"

_LOWER_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = rf"regexp_extract_all({_LOWER_SQL}, '[^\x20\x09-\x0D]+')"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Configure the session and read a Parquet table from the data directory."""
    return configure(spark).read.parquet(f"{str(sf_dir).rstrip('/')}/{name}.parquet")


def tokenize_with_checksums(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces with the ``$TOKENIZER_DIR`` tokenizer; add ``ids_crc32``."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = tokenize_into_pieces(docs, tokenizer_file, SEQUENCE_TOKENS, END_ID)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def _is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the held-out fold. Null ids are never held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == 1, F.lit(False)
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words sampled per document with source weights 1, 2, 3 and at most three epochs."""
    docs = read_table(spark, sf_dir, "documents")
    sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    mix = mix_sources(sizes, assign_cyclic_weights(sizes, WEIGHT_PERIOD), F.col("size"))
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


# Water-filling: the level is the maximum of those obtained by capping each prefix of the sources.
SOURCE_TARGETS_SQL = f"""
WITH sized AS (SELECT doc_id, source, len({_WORDS_SQL}) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized GROUP BY source),
levels AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER so_far - source_size))
           / (sum(weight) OVER () - sum(weight) OVER so_far + weight) AS level
    FROM sources WINDOW so_far AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING))
SELECT doc_id, size, source_size,
       least(3 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; return line counts and a hash of the remaining text."""
    deduplicated = dedup_lines(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    digest = F.sha2(null_to_empty("text"), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


LINE_DEDUP_SQL = rf"""
WITH numbered AS (SELECT row_number() OVER () AS number, doc_id, text FROM documents),
lines AS (
    SELECT number, doc_id, unnest(parts) AS text, generate_subscripts(parts, 1) AS position
    FROM (SELECT *, string_split(coalesce(text, ''), chr(10)) AS parts FROM numbered)),
keyed AS (
    SELECT *, coalesce(doc_id, 9223372036854775807) AS document,
           regexp_replace({_LOWER_SQL}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM lines),
judged AS (
    SELECT *, length(key) >= 10 AND document > min(document) OVER (PARTITION BY key) AS dropped
    FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(text, chr(10) ORDER BY position) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY number, doc_id
"""


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack document pieces into the fewest 1,024-token sequences and return their placements."""
    pieces = tokenize_with_checksums(read_table(spark, sf_dir, "documents"))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def top_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 matches by integer inner product for every 100th embedding."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 1024).alias("vector"))
    return top_inner_products(vectors.filter(F.col("vec_id") % 100 == 0), vectors, 10)


TOP_MATCHES_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding IF isfinite(x)] AS vector
    FROM embeddings WHERE len(vector) = len(embedding)),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.vector, c.vector)]), 0) AS score
    FROM (SELECT DISTINCT * FROM vectors WHERE vec_id % 100 = 0) q
    JOIN vectors c ON q.vec_id <> c.vec_id)
SELECT query_id, (row_number() OVER best)::INTEGER AS rank, vec_id, score::BIGINT AS score
FROM scored WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id) QUALIFY rank <= 10
"""


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each document's exact-duplicate group with a stateful streaming job."""
    source_path = f"{str(sf_dir).rstrip('/')}/documents.parquet"
    job = ExactDeduplicator(
        configure(spark), source_path, new_scratch_path(spark, "exact-dedup")
    )
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return (
        job.catch_up()
        .result()
        .select("doc_id", "keep_id", "group_size", "kept", digest)
    )


EXACT_DUPLICATES_SQL = f"""
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       row_number() OVER (equal ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(normalized) AS text_sha256
FROM (SELECT doc_id, {_LOWER_SQL} AS normalized FROM documents)
WINDOW equal AS (PARTITION BY normalized)
"""


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a neural network trained with one third held out."""
    docs = read_table(spark, sf_dir, "documents").withColumn(
        "held_out", _is_held_out(3)
    )
    model = train_identifier(docs.filter(~F.col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute document log probabilities using a trigram model trained with one fifth held out."""
    docs = read_table(spark, sf_dir, "documents")
    docs = docs.select("doc_id", "text", _is_held_out(5).alias("held_out"))
    model = train_language_model(
        docs.filter(~F.col("held_out")), new_scratch_path(spark, "ngrams")
    )
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    base_cols = "doc_id", "held_out", "n_tokens", "n_known", train_tokens
    return score_documents(docs, model).select(
        *base_cols, "base_score", "score", "perplexity"
    )


def pseudonymized_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document using the key set in ``PSEUDONYM_KEY_CONF``."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, PUBLIC_PSEUDONYM_KEY).encode()
    return pseudonymize(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"), key
    )


def formatted_chats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render conversations as training text, dropping duplicates and prefixes of longer ones."""
    return format_chats(read_table(spark, sf_dir, "conversations"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _build_lloyd_sql(iterations: int) -> str:
    """Build k-means CTEs ``entries<n>`` and ``nearest<n>`` from ``pieces`` and ``entries0``."""
    assign_sql = """
nearest{0} AS MATERIALIZED (
    SELECT number, part, piece, entry,
           coalesce(list_sum([(p[1] - p[2]) * (p[1] - p[2]) FOR p IN list_zip(piece, centre)]), 0)
               AS distance
    FROM pieces JOIN entries{0} USING (part)
    QUALIFY row_number() OVER (PARTITION BY number, part ORDER BY distance, entry) = 1)"""
    update_sql = """,
means{0} AS (
    SELECT part, entry, position, floor(sum(x) / count(*))::BIGINT AS x
    FROM (SELECT part, entry, unnest(piece) AS x, generate_subscripts(piece, 1) AS position
          FROM nearest{0})
    GROUP BY ALL),
entries{1} AS MATERIALIZED (
    SELECT part, entry, coalesce(mean, centre) AS centre FROM entries{0}
    LEFT JOIN (SELECT part, entry, list(x ORDER BY position) AS mean FROM means{0} GROUP BY ALL)
    USING (part, entry)),"""
    ctes = (
        (assign_sql + update_sql).format(step, step + 1) for step in range(iterations)
    )
    return "".join(ctes) + assign_sql.format(iterations)


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Product-quantize embeddings with 16 codebooks of 64 centroids; return codes and errors."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    # Wrap the label in a struct to make the join null-safe.
    label = F.struct("label").alias("label")
    vectors = embeddings.select(
        "vec_id", label, quantize("embedding", 256).alias("vector")
    )
    codebooks, encoded = compress_vectors(vectors, parts=16, entries=64, iterations=2)
    label_errors = materialize(
        encoded.groupBy("label").agg(F.try_sum("error").alias("label_error"))
    )
    return (
        Lookup.measure(label_errors, "label")
        .join(encoded, ["vec_id"])
        .select(
            "vec_id",
            F.lower(F.hex("code")).alias("code"),
            "error",
            "label_error",
            F.lit(fingerprint(codebooks)).alias("codebooks_sha256"),
        )
    )


VECTOR_CODES_SQL = f"""
WITH kept AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY vec_id NULLS LAST, vector) AS number, *,
           (max(len(vector)) OVER () + 15) // 16 AS length
    FROM (SELECT *, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding IF isfinite(x)] AS vector
          FROM embeddings)
    WHERE len(vector) = len(embedding)),
pieces AS MATERIALIZED (
    SELECT number, part,
           [coalesce(vector[part * length + i + 1], 0) FOR i IN range(length)] AS piece
    FROM (SELECT *, unnest(range(16)) AS part FROM kept)),
entries0 AS (SELECT part, number - 1 AS entry, piece AS centre FROM pieces WHERE number <= 64),
{_build_lloyd_sql(2)}
SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
       sum(distance)::BIGINT AS error,
       (sum(sum(distance)) OVER (PARTITION BY label))::BIGINT AS label_error,
       (SELECT sha256(array_to_string(flatten(list(centre ORDER BY part, entry)), ','))
        FROM entries2) AS codebooks_sha256
FROM nearest2 JOIN kept USING (number) GROUP BY number, vec_id, label
"""


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER_FILE)
    docs = read_table(spark, sf_dir, "documents")
    return encode_documents(docs, tokenizer_file, with_decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "n_chunks",
        "n_shared",
    )


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign embeddings to eight clusters using ten iterations of exact integer k-means."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 1024).alias("vector"))
    centroids, clustered = cluster_vectors(
        vectors, k=8, iterations=10, dimensions=64, seed=3
    )
    digests = F.lit([fingerprint(centroid) for centroid in centroids]).cast(
        "array<string>"
    )
    return with_inertia(clustered).withColumn(
        "centroid_sha256", digests[F.col("cluster")]
    )


VECTOR_CLUSTERS_SQL = f"""
WITH pieces AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY sha256('3:' || vec_id) NULLS LAST) AS number, vec_id,
           0 AS part, piece
    FROM (SELECT *, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding IF isfinite(x)] AS piece
          FROM embeddings)
    WHERE len(embedding) = 64 AND len(piece) = 64),
entries0 AS (SELECT part, number - 1 AS entry, piece AS centre FROM pieces WHERE number <= 8),
{_build_lloyd_sql(10)}
SELECT vec_id, entry::INTEGER AS cluster, distance::BIGINT AS distance,
       (sum(distance) OVER (PARTITION BY entry))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia,
       sha256(array_to_string(centre, ',')) AS centroid_sha256
FROM nearest10 JOIN entries10 USING (entry) JOIN (SELECT number, vec_id FROM pieces) USING (number)
"""
