"""All names, numbers and keys in this module are synthetic or published sample values."""

import re
from datetime import date, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from linernotes.llm import jobs
from linernotes.llm.feistel import permute
from linernotes.llm.pii import pseudonymise, restore
from tests.helpers import collect_tuples
from tests.llm.corpus import (
    make_documents_df,
    get_executed_plan,
    prose,
    table,
    with_colliding_columns,
)

PSEUDONYM_KEY = "made-up key"

VALID_PII = {
    "4111111111111111": "card",
    "5500 0000 0000 0004": "card",
    "3782-822463-10005": "card",
    "DE89370400440532013000": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "123-45-6789": "ssn",
    "+1 (017) 555-0113": "phone",
    "212-555-0147": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.146": "ip_address",
    "1984-02-29": "date",
    "2001/12/31": "date",
    "12/31/1999": "date",
    "01.01.1900": "date",
    "Jo.Doe+42@mail.example.com": "email",
}
INVALID_PII = [
    "4111111111111112",
    "DE89370400440532013001",
    "666-45-6789",
    "123-00-6789",
    "192.0.2.256",
    "1.2.3.4.5",
    "1985-02-29",
    "1899-12-31",
    "13/31/1999",
    "ab4111111111111111cd",
    "version 2.0, 1234567 and a@b",
]


def pseudonymise_texts(spark, texts, key=PSEUDONYM_KEY) -> list[tuple]:
    return [
        row[1:]
        for row in collect_tuples(pseudonymise(make_documents_df(spark, texts), key))
    ]


def shape(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(re.findall(r"\d", number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
    ) % 10 == 0


def test_valid_values_get_valid_format_preserving_pseudonyms(spark):
    results = pseudonymise_texts(spark, [f"é ({value})." for value in VALID_PII])
    for (value, kind), (text, kinds) in zip(VALID_PII.items(), results):
        pseudonym = text.removeprefix("é (").removesuffix(").")
        assert (
            kinds == [kind] and pseudonym != value and shape(pseudonym) == shape(value)
        )
        assert kind != "card" or passes_luhn(pseudonym) and pseudonym[0] == value[0]
        assert kind != "ip_address" or max(map(int, pseudonym.split("."))) <= 255
        assert not value.startswith("+") or pseudonym.split()[0] == value.split()[0]
        if kind == "iban":
            assert (
                int(
                    "".join(
                        str(int(c, 36))
                        for c in pseudonym[4:] + pseudonym[:4]
                        if c != " "
                    )
                )
                % 97
                == 1
            )


def test_invalid_values_are_unchanged(spark):
    assert pseudonymise_texts(spark, INVALID_PII) == [
        (text, []) for text in INVALID_PII
    ]


def test_pseudonyms_are_consistent_across_documents_and_formats(spark):
    texts = [
        "4111111111111111 +1 (212) 555-0147 1999-12-31T10:00 jo@example.com",
        "4111-1111-1111-1111, +1.212.555.0147, 1999/12/31 10:00, JO@EXAMPLE.COM",
    ]
    (first, kinds), (second, _) = pseudonymise_texts(spark, texts)
    assert kinds == ["card", "phone", "date", "email"]
    assert re.sub(r"\D", "", first) == re.sub(r"\D", "", second)
    assert first.split()[-1].upper() == second.split()[-1]
    assert not set(
        pseudonymise_texts(spark, texts, "another key")[0][0].split()[3:]
    ) & set(first.split())


@pytest.mark.parametrize("radices", [[7], [2, 3], [10, 26, 3], [3, 2, 4, 2, 5]])
def test_feistel_network_is_an_invertible_permutation(spark, radices):
    numerals = [list(digits) for digits in product(*map(range, radices))]
    digits_df = spark.createDataFrame(
        [(digits,) for digits in numerals], "digits array<long>"
    )
    permute_args = (F.lit(radices), PSEUDONYM_KEY, F.lit("tweak"))
    permuted_df = digits_df.withColumn("image", permute(F.col("digits"), *permute_args))
    round_trip_rows = collect_tuples(
        permuted_df.withColumn(
            "back", permute(F.col("image"), *permute_args, inverse=True)
        )
    )
    assert sorted(permuted for _, permuted, _ in round_trip_rows) == numerals
    assert all(digits == restored for digits, _, restored in round_trip_rows)


def test_pseudonymise_restore_round_trip(spark):
    dates = [
        str(date(1900, 1, 1) + timedelta(n)) for n in [*range(0, 73049, 211), 73048]
    ]
    ssns = [f"{area:03}-99-9999" for area in (1, 665, 666, 667, 899)]
    texts = [
        " and ".join([*VALID_PII, *INVALID_PII]),
        " ".join(dates),
        " ".join(ssns),
        "0.9.10.255",
    ]
    pseudonymised_df = make_documents_df(
        spark, [text for text, _ in pseudonymise_texts(spark, texts)]
    )
    restored_df = pseudonymised_df.withColumn(
        "text", restore(F.col("text"), PSEUDONYM_KEY)
    )
    assert collect_tuples(restored_df) == list(enumerate(texts))


def test_handles_edge_case_rows_and_scans_long_texts_in_full(spark):
    long_text = f"{prose(1, 200_000)} {'a' * 200_000} {'7' * 200_000} 123-45-6789"
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (None, "123-45-6789"),
        (None, "123-45-6789"),
    ]
    docs = with_colliding_columns(
        make_documents_df(spark, rows), "pii_kinds", "value", "kinds"
    )
    result = pseudonymise(docs, PSEUDONYM_KEY)
    assert result.columns == docs.columns
    null_row, empty_row, (_, text, _), ssn_row, duplicate_row = collect_tuples(
        result, "doc_id", "text", "pii_kinds"
    )
    assert (null_row, empty_row) == ((1, None, []), (2, "", []))
    assert (
        ssn_row == duplicate_row and text == long_text[:-11] + ssn_row[1] != long_text
    )
    assert pseudonymise(make_documents_df(spark, []), PSEUDONYM_KEY).count() == 0


def test_replaces_only_pii_in_sample(spark, sample):
    result = jobs.pseudonymise_documents(spark, sample)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result))
    pii_pattern = (
        r"[a-z0-9.]+@[a-z0-9.]+com|\+1 \(\d+\) \d+-\d+|\d+(?:\.\d+){3}|\b\d{16}\b"
    )
    texts = dict(collect_tuples(result, "doc_id", "text"))
    replaced_count = 0
    for row in table(sample, "documents"):
        original = row["text"]
        pseudonymised = texts[row["doc_id"]]
        assert re.sub(pii_pattern, "", pseudonymised, flags=re.I) == re.sub(
            pii_pattern, "", original, flags=re.I
        )
        for value in re.findall(pii_pattern, original):
            assert (value in pseudonymised) == (
                value.isdigit() and not passes_luhn(value)
            )
            replaced_count += value not in pseudonymised
    assert replaced_count > 20
