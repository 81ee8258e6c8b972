"""Tests for secret detection. All keys and passwords in this file are fake."""

import hashlib
import random
import string

import pyarrow as pa
import pytest
from smeltery.llm.secret_scan import (
    find_secrets,
    mask_secrets,
    scan_secrets,
    train_randomness_model,
)
from smeltery.operators.rows import create_small_df
from smeltery.warehouse.table import BOOLEAN, TEXT
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import assert_same_rows

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "TEST1234" * 2
RANDOM = "q7ZpX2vLk9TbW4mRz8NcY1hJ"


@pytest.fixture(scope="module")
def model(spark):
    return train_randomness_model(documents(spark, []))


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("PassWord = 'hunter2'", [("assign", 12, 19)]),
        ('😀 "api_key":"abc.def"', [("assign", 13, 20)]),
        ("token=abcde", []),
        ("token=token: abcdefgh", []),
        ("ſecret=abcdefgh to\N{KELVIN SIGN}en=abcdefgh token\t=abcdefgh", []),
        (f"token={HEX}", [("assign", 6, 38), ("hex", 6, 38)]),
        (f"{'a' * 23} {'a' * 24}", [("hex", 24, 48)]),
        (f"é {ACCESS} AKIA1234", [("access", 2, 22)]),
        (f"é😀 {RANDOM}== é {RANDOM}", [("random", 3, 29), ("random", 32, 56)]),
    ],
)
def test_span_offsets_are_in_code_points(model, text, expected):
    assert find_secrets(pa.array(["ü", text, ""]), model) == [[], expected, []]


@pytest.mark.parametrize(
    ("alphabet", "length"),
    [
        (string.ascii_letters + string.digits, 24),
        (string.ascii_letters, 32),
        (HEX[:16], 20),
    ],
)
def test_detects_random_keys_without_keyword(model, alphabet, length):
    rng = random.Random(77)
    keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(400)]
    assert sum(map(bool, find_secrets(pa.array(keys), model))) >= 0.9 * len(keys)


def test_ordinary_identifiers_are_not_flagged(model):
    names = """
        computeQuarterlyRevenueGrowth XMLHttpRequestUpload MAXIMUM_PERMITTED_WEIGHT
        sha256_digest_length
        Donaudampfschifffahrtsgesellschaft internationalization /usr/share/doc/libxml2/examples
        2024-01-15-release-notes 4111111111111111 DE44500105175407324931 IMG_20240115_093000
        convertUtf8ToUtf16String x86_64-linux-gnu-gcc ---------------------- getElementsByTagNameNS
    """.split()
    assert [
        name
        for name, spans in zip(names, find_secrets(pa.array(names), model))
        if spans
    ] == []


def test_randomness_model_learns_from_labeled_samples(spark):
    columns = {"label": TEXT, "is_secret": BOOLEAN, "text": TEXT}
    rows = [
        ("pin", True, "0123456789 " * 50),
        ("word", False, generate_prose(50, 1)),
        (None, None, None),
    ]
    model = train_randomness_model(
        documents(spark, []), create_small_df(spark, columns, rows)
    )
    assert find_secrets(pa.array(["4567890123456789"]), model) == [[("random", 0, 16)]]


def test_scans_and_masks_edge_case_rows_without_truncation(spark, model):
    long_text = generate_prose(20_000, 1)
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "token = 1")]
    docs_df = documents(
        spark, [*clean_rows, *[(9, f"{long_text} token={HEX}, {RANDOM}.")] * 2]
    )
    masked_df = mask_secrets(docs_df, model)
    assert masked_df.dtypes == docs_df.dtypes
    expected = [*clean_rows, *[(9, f"{long_text} token=[SECRET], [SECRET].")] * 2]
    assert_same_rows(masked_df.select("doc_id", "text"), expected)
    kinds_df = (
        scan_secrets(docs_df, model)
        .filter("size(spans) > 0")
        .select("doc_id", "spans.kind")
    )
    assert_same_rows(kinds_df, [(9, ["assign", "hex", "random"])] * 2)
    assert scan_secrets(documents(spark, []), model).isEmpty()
