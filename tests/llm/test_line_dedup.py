"""Tests for line deduplication across documents."""

import hashlib
import math
import zlib

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    SHARED_LINE,
    TEXTS_SCHEMA,
    read_documents,
    run_sql,
    table,
    with_conflicting_columns,
)
from threadmood.llm.line_dedup import dedup_lines, compute_keep_bitmaps
from threadmood.llm.queries import LINE_DEDUP_SQL, line_dedup


def test_query_matches_reference_sql(spark, any_corpus):
    assert_same_rows(line_dedup(spark, any_corpus), run_sql(any_corpus, LINE_DEDUP_SQL))


def test_query_matches_python_reference(spark, any_corpus):
    docs = read_documents(any_corpus)
    first_rank_by_key = {}
    expected = []
    ranks = [math.inf if doc["doc_id"] is None else doc["doc_id"] for doc in docs]
    for rank, doc in sorted(zip(ranks, docs), key=lambda pair: pair[0]):
        lines = (doc["text"] or "").encode().split(b"\n")
        keyed_lines = ((line, line.strip().lower().decode()) for line in lines)
        retained = [
            line
            for line, key in keyed_lines
            if len(key) < 10 or first_rank_by_key.setdefault(key, rank) == rank
        ]
        digest = hashlib.sha256(b"\n".join(retained)).hexdigest()
        expected.append((doc["doc_id"], len(lines), len(lines) - len(retained), digest))
    assert_same_rows(line_dedup(spark, any_corpus), expected)


def test_first_document_keeps_all_occurrences_of_duplicate_line(spark):
    rows = [
        (2, f"{SHARED_LINE}\néééééééééé\nééééééééé\n{SHARED_LINE}"),
        (5, f"\t{SHARED_LINE.lower()} \r\néééééééééé\nééééééééé\nÉÉÉÉÉÉÉÉÉÉ\n"),
        (None, SHARED_LINE),
        (7, None),
    ]
    docs = with_conflicting_columns(
        table(spark, TEXTS_SCHEMA, rows), "bitmap", "document", "n_lines"
    )
    assert_same_rows(
        dedup_lines(docs).select("doc_id", "text", "n_lines", "n_dropped", "bitmap"),
        [
            (*rows[0], 4, 0, "mine"),
            (5, "ééééééééé\nÉÉÉÉÉÉÉÉÉÉ\n", 5, 2, "mine"),
            (None, "", 1, 1, "mine"),
            (7, None, 1, 0, "mine"),
        ],
    )


def test_lowest_doc_id_keeps_duplicate_line_across_partitions_and_batches(
    spark, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rows = [
        (n, f"{SHARED_LINE}\nline of the pair {n // 2}") for n in range(299, -1, -1)
    ]
    dropped_counts = dedup_lines(table(spark, TEXTS_SCHEMA, rows)).select(
        "doc_id", "n_dropped"
    )
    assert_same_rows(dropped_counts, [(n, (n > 0) + n % 2) for n in range(300)])


def test_keep_bitmap_of_long_document_is_compressed(spark):
    rows = [(0, SHARED_LINE), (1, "x\n" * 200_001 + SHARED_LINE)]
    ((doc_id, _, bitmap),) = collect_rows(
        compute_keep_bitmaps(table(spark, TEXTS_SCHEMA, rows))
    )
    assert doc_id == 1 and len(bitmap) < 100
    assert zlib.decompress(bitmap) == b"\xff" * 25_000 + bytes([0b11111101])
