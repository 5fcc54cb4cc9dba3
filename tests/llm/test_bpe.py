"""Tests that byte-pair encoding with chunk deduplication matches full-text tokenization."""

import hashlib
import os
from itertools import pairwise
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from tests.comparing import assert_same_rows, collect_column, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    TEXTS_SCHEMA,
    read_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from threadmood.llm import bpe, content_chunks
from threadmood.llm.bpe import decode_documents, encode_documents
from threadmood.llm.content_chunks import split_into_chunks, rolling_hashes
from threadmood.llm.queries import (
    TOKENIZER_FILE,
    WORD_TOKENIZER_FILE,
    encoded_documents,
)
from threadmood.llm.splicing import ChunkedEncoder
from threadmood.llm.word_ids import supports_word_caching

TOKENIZER_FILES = [WORD_TOKENIZER_FILE, TOKENIZER_FILE]

# Synthetic fragments whose tokenization depends on the surrounding text.
FRAGMENTS = [
    *[
        "the",
        "ing",
        "ΟΔΟΣ",
        "İ",
        "é",
        "e",
        "\u0301",
        "\u0323",
        "\u1100",
        "\u1161",
        "\u11a8",
        "中文",
    ],
    *["'", "'s", "'ll", "l", "?", "...", "7", "42", "🙂", "\0"],
    *["<|endoftext|>", "<|end", "oftext|>"],
    *[" "] * 8,
    *["  ", "\n", "\r\n", "\t", "\x0b", "\x0c", "\x1c", "\x85", "\xa0", "\u2003"],
]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def random_text(seed, n_fragments):
    return "".join(Random(seed).choices(FRAGMENTS, k=n_fragments))


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_with_splicer(encoder, text, boundaries):
    chunks = [
        text[start:stop].encode()
        for start, stop in pairwise([0, *boundaries, len(text)])
    ]
    ids = encoder.splice(
        text.encode(), [(len(chunk), encoder.encode(chunk)) for chunk in chunks]
    )
    return np.frombuffer(ids, np.int32).tolist()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_query_matches_full_text_tokenization(spark, any_corpus):
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER_FILE))
    expected = []
    for doc in read_documents(any_corpus):
        ids = reference_token_ids(tokenizer, doc["text"])
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc["doc_id"], len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    assert_same_rows(
        encoded_documents(spark, any_corpus).drop("n_chunks", "n_shared"), expected
    )


def test_rolling_hashes_match_sequential_gear_hash():
    data = random_text(0, 200).encode()
    gear_hash = 0
    expected = []
    for byte in data:
        gear_hash = (2 * gear_hash + int(content_chunks._GEAR_TABLE[byte])) % 2**16
        expected.append(gear_hash)
    assert rolling_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


def test_chunks_are_stable_across_passage_offsets():
    passage = generate_text(1, 2000, "yo")
    texts = [passage, None, f"{generate_text(2, 33)} {passage} end", "", passage]
    chunks, null_chunks, shifted_chunks, empty_chunks, duplicate_chunks = (
        split_into_chunks(pa.array(texts), 128)
    )
    assert "".join(chunk.decode() for chunk in shifted_chunks) == texts[2]
    assert (
        null_chunks == empty_chunks == []
        and duplicate_chunks == chunks
        and len(chunks) > 50
    )
    assert len(set(chunks) - set(shifted_chunks)) <= 3
    assert any(
        left[-1:].isalpha() and right[:1].isalpha() for left, right in pairwise(chunks)
    )


def test_word_caching_requires_compatible_tokenizer():
    word_tokenizer, byte_tokenizer = (
        Tokenizer.from_file(tokenizer_path(name)) for name in TOKENIZER_FILES
    )
    assert supports_word_caching(word_tokenizer) and not supports_word_caching(
        byte_tokenizer
    )
    text = " ".join(f"{char} x{char}{char}?!" for char in map(chr, range(0x500)))
    assert encode_with_splicer(
        ChunkedEncoder(word_tokenizer.to_str()), text, []
    ) == reference_token_ids(word_tokenizer, text)
    word_tokenizer.add_tokens(["two words"])
    assert not supports_word_caching(word_tokenizer)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_splicing_handles_arbitrary_chunk_boundaries(name):
    tokenizer_json = Path(tokenizer_path(name)).read_text()
    encoder = ChunkedEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for seed in range(600):
        text = random_text(seed, 120)
        boundaries = sorted(Random(seed).sample(range(1, len(text)), seed % 12))
        assert encode_with_splicer(encoder, text, boundaries) == reference_token_ids(
            tokenizer, text
        )


def test_splice_window_expands_to_cover_boundary_effects():
    # Pairs merge left to right, so a boundary after an odd number of them shifts all later tokens.
    vocabulary = {
        token: token_id for token_id, token in enumerate([" ", "a", " a", " a a", "b"])
    }
    tokenizer = Tokenizer(BPE(vocabulary, [(" ", "a"), (" a", " a")]))
    encoder = ChunkedEncoder(tokenizer.to_str())
    text = " b" * 50 + " a" * 301 + " b" * 50
    for boundary in range(95, 320, 3):
        assert encode_with_splicer(
            encoder, text, [boundary, boundary + 200]
        ) == reference_token_ids(tokenizer, text)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_chunk_reuse_across_tasks_preserves_token_ids(spark, setting, name):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    passage = random_text(99, 1500)
    texts = [
        f"{random_text(n, n)}{passage[n:]}{random_text(-n, 30)}" for n in range(40)
    ]
    texts += [text for _, text, *_ in EDGE_CASE_DOCUMENTS]
    texts += ["x" * 50_000, random_text(5, 9000).replace(" ", "")] * 2
    docs = with_conflicting_columns(
        table(spark, TEXTS_SCHEMA, enumerate(texts)), "partition", "ids"
    )
    path = tokenizer_path(name)
    encoded_df = encode_documents(docs, path, chunk_bytes=64, section_bytes=9000)
    actual = collect_rows(decode_documents(encoded_df, path))
    tokenizer = Tokenizer.from_file(path)
    assert len(actual) == len(texts)
    for doc_id, ids, n_chunks, n_shared, decoded in actual:
        assert ids == reference_token_ids(tokenizer, texts[doc_id])
        assert decoded == tokenizer.decode(ids, skip_special_tokens=False)
        assert doc_id >= 40 or n_shared > 0.7 * n_chunks
        assert name != TOKENIZER_FILE or decoded == (texts[doc_id] or "")


def test_duplicate_chunk_is_encoded_once_and_delivered_once_per_section(
    spark, monkeypatch
):
    delivered_dfs, original_deliver = [], bpe.deliver
    monkeypatch.setattr(
        bpe, "deliver", lambda df: delivered_dfs.append(df) or original_deliver(df)
    )
    duplicate_text = " ".join(map(str, range(3000)))
    texts = [
        duplicate_text if n % 3 else " ".join(f"{n}x{m}" for m in range(300))
        for n in range(90)
    ]
    docs = table(spark, TEXTS_SCHEMA, enumerate(texts)).repartition(4, "doc_id")
    encoded_df = encode_documents(docs, tokenizer_path(WORD_TOKENIZER_FILE))
    (chunks,) = split_into_chunks(pa.array([duplicate_text]), bpe.CHUNK_BYTES)
    assert [df.count() for df in delivered_dfs] == [len(chunks), 4 * len(chunks)]
    expected = [(n, len(chunks) if n % 3 else 0) for n in range(90)]
    assert_same_rows(encoded_df.select("doc_id", "n_shared"), expected)


def test_nondeterministic_partitioning_preserves_token_ids(spark):
    texts = [generate_text(doc_id % 5, 300) for doc_id in range(20)]
    random_key = F.udf(lambda: Random().randrange(99), "int").asNondeterministic()()
    docs = (
        table(spark, TEXTS_SCHEMA, enumerate(texts))
        .withColumn("lot", random_key)
        .repartition(6, "lot")
    )
    path = tokenizer_path(WORD_TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    expected = [
        (doc_id, reference_token_ids(tokenizer, text))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(encode_documents(docs, path).select("doc_id", "ids"), expected)


def test_ignores_truncation_and_padding_in_tokenizer_file(spark, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER_FILE))
    texts = ["a", generate_text(0, 50)]
    expected = [reference_token_ids(tokenizer, text) for text in texts]
    tokenizer.enable_truncation(4)
    tokenizer.enable_padding(length=4)
    tokenizer.save(str(tmp_path / "cutting.json"))
    encoded_df = encode_documents(
        table(spark, TEXTS_SCHEMA, enumerate(texts)), f"{tmp_path}/cutting.json"
    )
    assert collect_column(encoded_df.orderBy("doc_id"), "ids") == expected


def test_decoding_skips_invalid_ids_and_preserves_other_columns(spark):
    rows = [
        (None,),
        ([],),
        ([3306, None, -5, 10**6, 49407],),
        ([49408],),
        ([320, 321],),
    ]
    ids_df = with_conflicting_columns(table(spark, "ids array<int>", rows), "Decoded")
    decoded_df = decode_documents(
        ids_df.coalesce(1), tokenizer_path(WORD_TOKENIZER_FILE)
    )
    expected = ["", "", "hello</w> <|endoftext|>", "", "a</w> b</w>"]
    assert collect_rows(decoded_df.select("decoded", "row")) == [
        (text, "mine") for text in expected
    ]
