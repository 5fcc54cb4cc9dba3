"""Tests for streaming exact deduplication."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    run_sql,
    table,
    with_conflicting_columns,
    write_documents,
)
from threadmood.llm.exact_dedup import ExactDeduplicator
from threadmood.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates
from threadmood.sources.stored import StoredTable

GROUP_COLUMNS = "doc_id", "keep_id", "group_size", "kept"


def test_query_matches_reference_sql(spark, any_corpus):
    assert_same_rows(
        exact_duplicates(spark, any_corpus), run_sql(any_corpus, EXACT_DUPLICATES_SQL)
    )


def test_micro_batches_match_brute_force_and_reread_each_file_once(
    spark, tmp_path, monkeypatch
):
    rng = Random(0)
    input_dir = tmp_path / "inbox"
    scans = []
    rows = [(n, rng.choice("ÉéeE") + str(rng.randrange(90))) for n in range(400)]
    for file_index in range(8):
        write_documents(input_dir / f"{file_index}.parquet", rows[file_index::8])
    groups = defaultdict(list)
    original_texts_at = ExactDeduplicator._texts_at
    for doc_id, text in rows:
        groups[text.encode().lower()].append(doc_id)

    def spy_texts_at(job, hits):
        scans.append(original_texts_at(job, hits))
        return scans[-1]

    monkeypatch.setattr(ExactDeduplicator, "_texts_at", spy_texts_at)
    job = ExactDeduplicator(
        spark, str(input_dir), str(tmp_path / "job"), batch_bytes=1
    ).catch_up()
    expected = [
        (n, ids[-1], len(ids), n == ids[-1]) for ids in groups.values() for n in ids
    ]
    assert_same_rows(job.result().select(*GROUP_COLUMNS), expected)
    assert job.decisions.read().select("batch").distinct().count() >= 8
    assert sum(scan.select("locator.file").distinct().count() for scan in scans) == 8


def test_recovers_state_after_crash_and_preserves_original_id(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "in box"
    job_dir = str(tmp_path / "job")
    write_documents(input_dir / "1.parquet", [(5, "Same"), (6, "other")])
    ExactDeduplicator(spark, str(input_dir), job_dir).catch_up()

    def append_and_crash(*args):
        monkeypatch.undo()
        StoredTable.append(*args)
        raise RuntimeError("The machine is lost.")

    write_documents(input_dir / "2.parquet", [(1, "sAME"), (9, "same")])
    monkeypatch.setattr(StoredTable, "append", append_and_crash)
    with pytest.raises(StreamingQueryException, match="The machine is lost"):
        ExactDeduplicator(spark, str(input_dir), job_dir).catch_up()
    job = ExactDeduplicator(spark, str(input_dir), job_dir).catch_up()

    expected = [(1, 9, 3, False), (5, 9, 3, False), (9, 9, 3, True), (6, 6, 1, True)]
    assert_same_rows(job.result().select(*GROUP_COLUMNS), expected)
    originals_df = job.decisions.read().select("doc_id", "original_id")
    assert_same_rows(originals_df, [(1, 5), (5, 5), (9, 5), (6, 6)])


def test_hash_collisions_are_not_treated_as_duplicates(spark, tmp_path):
    def length_as_digest(text):
        return F.length(text).cast("string").cast("binary")

    input_dir = tmp_path / "in box"
    job = ExactDeduplicator(
        spark, str(input_dir), str(tmp_path / "job"), digest=length_as_digest
    )
    first_batch_df = table(spark, TEXTS_SCHEMA, [(1, "cat"), (2, "dog")])
    with_conflicting_columns(first_batch_df, "digest", "locator").write.parquet(
        str(input_dir)
    )
    job.catch_up()
    filler_rows = [(0, "filler")] * 32_777
    write_documents(
        input_dir / "later.parquet", [(3, "DOG"), *filler_rows, (4, "Cat"), (5, "owl")]
    )
    assert_same_rows(
        job.catch_up().result().filter("doc_id > 0").select(*GROUP_COLUMNS),
        [
            (1, 4, 2, False),
            (4, 4, 2, True),
            (2, 3, 2, False),
            (3, 3, 2, True),
            (5, 5, 1, True),
        ],
    )
