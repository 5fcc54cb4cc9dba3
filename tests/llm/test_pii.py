"""Tests for PII pseudonymization. All numbers, addresses and keys are synthetic test data."""

import hashlib
import re
from datetime import datetime

import pytest

from tests.comparing import assert_same_rows, collect_column, collect_rows
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    read_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from threadmood.llm.feistel import Permutation
from threadmood.llm.pii import pseudonymize, restore
from threadmood.llm.pii_formats import MONTHS, iban_check_digits, luhn_digit
from threadmood.llm.queries import PUBLIC_PSEUDONYM_KEY, pseudonymized_texts

KEY = b"test key"

PII_SAMPLES = {
    "4111111111111111": "card",
    "4111-1111-1111-1111": "card",
    "3782 822463 10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "de89370400440532013000": "iban",
    "gb82 west 1234 5698 7654 32": "iban",
    "BE68\xa05390\xa00754\xa07034": "iban",
    "4111.1111.1111.1111": "card",
    "4111\xa01111\xa01111\xa01111": "card",
    "078-05-1120": "ssn",
    "+1 (212) 555-0142": "phone",
    "+1 (152) 555-0142": "phone",
    "212.555.0142": "phone",
    "+12125550142": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ip",
    "Ada.Doe42@mail.example.com": "email",
    "1987-11-23": "date",
    "23.11.1987": "date",
    "11/23/1987": "date",
    "23/11/1987": "date",
}
# Expected patterns for values whose pseudonyms may differ in character set or length.
PII_REPLACEMENT_PATTERNS = {
    "иван@пример.com": r"[а-џѡ-ҁ]{4}@[а-џѡ-ҁ]{6}\.com",
    "Иван@пример.рф": r"[Ѐ-ҁ]{4}@[а-ҁ]{6}\.рф",
    "张伟@例子.com": r"[一-鿿]{2}@[一-鿿]{2}\.com",
    "Zoë.Łoś@example.org": r"[A-Z][a-z][à-ö]\.\w[a-z]\w@[a-z]{7}\.org",
    "राम@example.in": r"[ऀ-ॿ]{3}@[a-z]{7}\.in",
    "23 novembre 1987": r"\d\d [a-zéû]+ \d{4}",
    "23. November 1987": r"\d\d\. [A-Z][a-zä]+ \d{4}",
    "23 de noviembre de 1987": r"\d\d de [a-z]+ de \d{4}",
    "November 23rd, 1987": r"[A-Z][a-z]+ \d+(st|nd|rd|th), \d{4}",
    "2nd of JUNE 1990": r"\d+(st|nd|rd|th) of [A-Z]+ \d{4}",
    "2001:db8::8a2e:370:7334": r"2001:\w{3}::\w{4}:\w{3}:\w{4}",
    "2001:0DB8:0000:0000:0000:8A2E:0370:7334": r"2001:0\w{3}(:0000){3}(:[0-9A-F]{4}){3}",
    "fdab::cafe": r"fdab::\w{4}",
}
NON_PII_TEXTS = [
    "at 12:30:45, std::vector, 2001:: and 2001:1:2",
    "no12 is the first one, 31 avril 1987",
    "4111111111111112",
    "GB83 WEST 1234 5698 7654 32",
    "666-05-1120",
    "100 200 3000",
    "300.1.2.3 and 1.2.3.4.5",
    "2023-02-30",
    "version 2.0, 42 items at 3.50, order A4111111111111111",
    "pi is 3.4111111111111111 @ noon",
    "",
    None,
]


def pseudonymize_texts(spark, texts, key=KEY):
    result = pseudonymize(table(spark, TEXTS_SCHEMA, enumerate(texts)), key)
    return collect_column(result.orderBy("doc_id"), "text")


def layout(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


@pytest.mark.parametrize("size", [1, 2, 10, 257, 1000])
def test_feistel_permutation_is_invertible_for_any_domain_size(size):
    permutation = Permutation(KEY, "tweak", size)
    permuted = [permutation.advance(number, 1) for number in range(size)]
    assert (
        sorted(permuted)
        == [permutation.advance(value, -1) for value in permuted]
        == [*range(size)]
    )
    assert size == 1 or all(value != number for number, value in enumerate(permuted))


def test_check_digits_match_published_examples():
    assert luhn_digit("7992739871") == "3"
    assert iban_check_digits("GB", "WEST12345698765432") == "82"


def test_pseudonymization_preserves_format_and_is_reversible(spark):
    docs = table(
        spark,
        TEXTS_SCHEMA,
        enumerate(f"🙂 ({value}), {value}." for value in PII_SAMPLES),
    )
    pseudonymized = pseudonymize(
        with_conflicting_columns(docs, "new", "spans"), KEY
    ).orderBy("doc_id")
    for value, (text, spans) in zip(
        PII_SAMPLES, collect_rows(pseudonymized.select("text", "spans"))
    ):
        (pseudonym,) = {text[span["start"] :][: span["length"]] for span in spans}
        assert [span["kind"] for span in spans] == [PII_SAMPLES[value]] * 2
        assert pseudonym != value and layout(pseudonym) == layout(value)
        assert text == f"🙂 ({pseudonym}), {pseudonym}."
    assert_same_rows(restore(pseudonymized, KEY).select("doc_id", "text"), docs)


def test_values_in_other_scripts_and_languages_are_replaced_and_restored(spark):
    docs = table(
        spark,
        TEXTS_SCHEMA,
        enumerate(f"({value}): " for value in PII_REPLACEMENT_PATTERNS),
    )
    pseudonymized = pseudonymize(docs, KEY).orderBy("doc_id")
    for (value, pattern), (text, spans) in zip(
        PII_REPLACEMENT_PATTERNS.items(), collect_rows(pseudonymized["text", "spans"])
    ):
        assert re.fullmatch(pattern, text[1:-3]) and text[1:-3] != value
        assert [(span["start"], span["length"]) for span in spans] == [
            (1, len(text) - 4)
        ]
    assert_same_rows(restore(pseudonymized, KEY).select("doc_id", "text"), docs)


def test_dates_round_trip_for_every_month_and_language(spark):
    date_formats = {
        0: "{month} {day}, 1988",
        2: "{day} {month} 1988",
        4: "{day}. {month} 1988",
    }
    texts = [
        fmt.format(day=day, month=month)
        for language, fmt in (date_formats | {3: "{day} de {month} de 1988"}).items()
        for month in MONTHS[language].split()
        for day in range(10, 30)
    ]
    docs = table(spark, TEXTS_SCHEMA, enumerate(texts))
    pseudonymized = pseudonymize(docs, KEY)
    assert set(collect_column(pseudonymized, "n_replaced")) == {1}
    assert_same_rows(restore(pseudonymized, KEY).select("doc_id", "text"), docs)


def test_pseudonyms_match_reference_permutation(spark):
    key_prefix = hashlib.sha256(KEY).digest() + b"ip:10000:"

    def encrypt(number):
        left, right = divmod(number, 128)
        for round_index in range(10):
            round_output = (
                hashlib.shake_256(key_prefix + bytes([round_index, right])).digest(1)[0]
                % 128
            )
            left, right = right, left ^ round_output
        number = right * 128 + left
        return number if number < 10_000 else encrypt(number)

    cycle = [".".join(f"{number:04}") for number in sorted(range(10_000), key=encrypt)]
    assert pseudonymize_texts(spark, cycle) == cycle[1:] + cycle[:1]


def test_pseudonyms_are_consistent_across_formats_and_differ_across_keys(spark):
    numbers = [
        "4111111111111111",
        "4111 1111 1111 1111",
        "+1 (212) 555-0142",
        "1-212-555-0142",
    ]
    date_formats = ["%Y-%m-%dT10:00", "%d.%m.%Y", "%m/%d/%Y", "%B %d, %Y", "%d %b %Y"]
    texts = [*numbers, *(datetime(1987, 11, 23).strftime(fmt) for fmt in date_formats)]
    pseudonyms = pseudonymize_texts(spark, texts)
    digits = [re.sub("[^0-9]", "", text) for text in pseudonyms]
    assert digits[0] == digits[1] and digits[2] == digits[3]
    assert (
        len(
            {
                datetime.strptime(text, fmt)
                for text, fmt in zip(pseudonyms[4:], date_formats)
            }
        )
        == 1
    )
    assert not {*texts, *pseudonyms} & set(
        pseudonymize_texts(spark, texts, b"another key")
    )


def test_values_failing_validation_are_unchanged(spark):
    assert pseudonymize_texts(spark, NON_PII_TEXTS) == NON_PII_TEXTS


def test_pii_is_detected_next_to_uppercase_words_and_digits(spark):
    cases = [
        ("", "BE68 5390 0754 7034", " BIC GKCCBEBB"),
        ("pay to ", "ES91 2100 0418 4502 0005 1332", " 250 EUR"),
        ("since 2024 ", "4111 1111 1111 1111", " 123"),
    ]
    pseudonymized = pseudonymize_texts(spark, ["".join(case) for case in cases])
    pseudonyms = pseudonymize_texts(spark, [value for _, value, _ in cases])
    for (prefix, value, suffix), text, pseudonym in zip(
        cases, pseudonymized, pseudonyms
    ):
        assert pseudonym != value and text == prefix + pseudonym + suffix


def test_pii_at_end_of_long_text_is_replaced(spark):
    prefix = generate_text(0, 100_000) + "a" * 100_000
    (text,) = pseudonymize_texts(spark, [f"{prefix} 192.0.2.17"])
    assert text.startswith(prefix) and "192.0.2.17" not in text


def test_query_replaces_all_valid_pii_and_preserves_other_text(spark, any_corpus):
    docs = [(doc["doc_id"], doc["text"]) for doc in read_documents(any_corpus)]
    pseudonymized = pseudonymized_texts(spark, any_corpus)
    pattern = re.compile(
        r"\b[2-9]\d{15}\b|\(\d{3}\) \d{3}-\d{4}|\d+(?:\.\d+){3}|\S+@\S+"
    )

    def extract_pii(rows):
        matches = {value for _, text in rows for value in pattern.findall(text or "")}
        return {v for v in matches if not v.isdigit() or luhn_digit(v[:-1]) == v[-1]}

    before = extract_pii(docs)
    after = extract_pii(collect_rows(pseudonymized.select("doc_id", "text")))
    assert len(before) == len(after) and not before & after
    assert_same_rows(
        restore(pseudonymized, PUBLIC_PSEUDONYM_KEY.encode()).select("doc_id", "text"),
        docs,
    )
