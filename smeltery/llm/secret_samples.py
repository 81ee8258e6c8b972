"""Synthetic labelled samples for bootstrapping a secret scanner without real labelled data."""

import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, StringType

from smeltery.operators.rows import create_small_df

SAMPLES_PER_LABEL = 4000

# Alphabets commonly used to encode keys and tokens.
KEY_ALPHABETS = {
    "hex": "0123456789abcdef",
    "upper_hex": "0123456789ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.ascii_lowercase + string.digits,
    "upper_base36": string.ascii_uppercase + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "url_base64": string.ascii_letters + string.digits + "-_",
}

# Words that are common in the names of variables, settings and files.
NAME_WORDS = """
    abstract access account adapter address application array async attribute backup balance base
    batch binary block buffer builder button cache callback change channel check child class client
    column command component config connection context controller convert count create current
    customer data debug default delete description directory display document download element email
    enable engine entry environment error event exception execute export factory field file filter
    first format frame function get global graph group handler hash header height helper http image
    import index info input instance interface invoice item job json key label layout length level
    library limit link list load local log manager map max memory message method mobile model module
    name network next node number object offset option order output package page parse path payment
    pool position process product profile project provider public query queue range read record
    request resource response result retry row schema search server service session set size source
    start state status storage stream string style system table task template test text thread
    timeout total type update user utility validate value version view width window worker write
""".split()


def generate_synthetic_samples(spark: SparkSession, seed: int = 0) -> DataFrame:
    """Generate seeded random keys and identifiers as rows of `label`, `is_secret` and `text`."""
    rng = random.Random(seed)
    sample_range = range(SAMPLES_PER_LABEL)
    rows = [
        (
            label,
            True,
            " ".join("".join(rng.choices(alphabet, k=32)) for _ in sample_range),
        )
        for label, alphabet in KEY_ALPHABETS.items()
    ]
    for label, case_funcs, separators in [
        ("camel_case", [str.capitalize], [""]),
        ("lower_case", [str.lower], ["_", "-", "/", ""]),
        ("upper_case", [str.upper], ["_", "-", ""]),
        (
            "mixed_case",
            [str.capitalize, str.lower, str.upper],
            ["_", "-", "/", "+", "", ""],
        ),
    ]:
        rows.append(
            (
                label,
                False,
                " ".join(
                    _generate_identifier(rng, case_funcs, separators)
                    for _ in sample_range
                ),
            )
        )
    rows.append(
        ("number", False, " ".join(_generate_serial_number(rng) for _ in sample_range))
    )
    column_types = {
        "label": StringType(),
        "is_secret": BooleanType(),
        "text": StringType(),
    }
    return create_small_df(spark, column_types, rows)


def _generate_identifier(
    rng: random.Random, case_funcs: list, separators: list[str]
) -> str:
    parts = [
        rng.choice(case_funcs)(word)
        for word in rng.choices(NAME_WORDS, k=rng.randint(2, 5))
    ]
    if rng.random() < 0.4:
        number = rng.choice(["", "", "v"]) + str(rng.randrange(10 ** rng.randint(1, 4)))
        parts.insert(rng.randint(1, len(parts)), rng.choice(case_funcs)(number))
    if parts[0].istitle() and rng.random() < 0.5:
        parts[0] = parts[0].lower()
    return rng.choice(separators).join(parts)


def _generate_serial_number(rng: random.Random) -> str:
    """Generate a string resembling a date or a phone, card or account number."""
    letters = "".join(rng.choices(string.ascii_uppercase, k=rng.randint(1, 4)))
    groups = [
        rng.choices(string.digits, k=rng.randint(2, 8))
        for _ in range(rng.randint(2, 4))
    ]
    return rng.choice(["", "+", letters]) + rng.choice(["", "-", "/"]).join(
        map("".join, groups)
    )
