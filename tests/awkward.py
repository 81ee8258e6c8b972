"""Generate a small snapshot in which nearly every value is an edge case.

All data is synthetic, including the deliberately malformed CSV lines. Values are sampled from
short lists so that ties, duplicates and key collisions are common.
"""

import random
from datetime import date, datetime

from smeltery.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from smeltery.sources.extracts import source_name
from smeltery.sources.snapshot import (
    CUSTOMER_DELTA,
    EXTRACT_CORRECTIONS,
    EXTRACT_LINES,
    PRODUCT_DELTA,
    SALES_DELTA,
)

NBSP = "\N{NO-BREAK SPACE}"
FIRST_NAMES = ["Ann", " ann ", "Zoë", "ЯНА", "яна", "", " ", None]
LAST_NAMES = [
    "Berg",
    "berg ",
    "Burg",
    "Erg",
    "Bergs",
    "Breg",
    "B",
    "C",
    "B😀rg",
    "\tBerg",
    "",
    None,
]
CODES = ["S", "m", " M ", "F", "f ", "r ", "T", "Female", "\tM", "", "x", None]
GENDERS = ["F", "F \r", "\r F", " male ", f"M{NBSP}", "Fe\tmale", "n/a", "", None]
COUNTRIES = [
    "DE",
    "germany ",
    " US\r",
    f"{NBSP} uk",
    "España",
    "unknown",
    "A B\t",
    " ",
    None,
]
EDGE_CASE_BIRTHDATES = [
    *[date(1996, 2, 29)] * 3,
    date(1923, 12, 31),
    date(1924, 1, 1),
    date(2024, 6, 1),
    date(2025, 12, 31),
    date(2026, 1, 1),
    None,
]
CREATE_DATES = [
    date(2023, 1, 1),
    date(2023, 1, 2),
    date(2024, 2, 29),
    date(2026, 1, 2),
    None,
]
PRODUCT_START_DATES = [
    datetime(2022, 12, 31),
    datetime(2024, 2, 29),
    datetime(2024, 2, 29, 23, 59, 59),
    datetime(2024, 3, 1),
    datetime(2025, 3, 30, 2, 30),
    None,
]
VALID_DATE_KEYS = [
    20221230,
    20221231,
    20230228,
    20240229,
    20240301,
    20250228,
    20250630,
    20250701,
]
LATE_DATE_KEYS = [20251005, 20251006, 20251231, 20260101, 20260228, 20260301]
INVALID_DATE_KEYS = [
    0,
    None,
    20230229,
    20231301,
    20230100,
    2023011,
    202301011,
    -2023011,
    -(2**31),
]
CATEGORY_CODES = ["AA-BB-", "aa-bb-", "AA_BB/", "CC-DD-", "EE-FF-", "ZZ-ZZ-"]
EXTRACT_DATES = [date(2026, 1, day) for day in (1, 2, 9)]
MALFORMED_FIELDS = [
    *[
        "+5",
        "1.0",
        " 7",
        "7 ",
        "٣",
        "-",
        "-0",
        "007",
        "2147483648",
        "9223372036854775808",
        "5\r",
    ],
    *[
        "2023-02-29",
        "2024-2-9",
        "0000-01-01",
        "1500-03-01",
        "2024-02-29T10:00:00",
        "2024-02-29",
    ],
    *[
        "2024-02-29 24:00:00",
        "2024-02-29 23:59:60",
        "2024-02-29 23:59:59",
        "2024-02-29 1:00:00",
    ],
    *['"a,b"', '"', "é" * 50, "é" * 51, "😀" * 50, "a\rb", "a;b", "\0", ""],
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Return the rows of every snapshot table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def perturb_key(key: str) -> str | None:
        return choice([key] * 12 + [key.lower(), f"{key}  ", f" {key}", "", None])

    def make_customer_id(id_limit: int) -> int | None:
        return choice([*range(id_limit), -5, 2**40, None])

    def make_customer(id_limit: int) -> tuple:
        key = perturb_key(f"KV{rng.randrange(70)}")
        names = choice(FIRST_NAMES), choice(LAST_NAMES)
        return (
            make_customer_id(id_limit),
            key,
            *names,
            choice(CODES),
            choice(CODES),
            choice(CREATE_DATES),
        )

    def make_product(id_limit: int) -> tuple:
        full_key = perturb_key(f"{choice(CATEGORY_CODES)}P{rng.randrange(id_limit)}")
        key = choice([full_key] * 15 + ["AA"])
        name = choice(["Tent", " Tent", "Big tent ", "Stove", "  ", "", None])
        cost = choice([1, 30, 0, -4, 2**31 - 1, None])
        return (
            choice([*range(40), None]),
            key,
            name,
            cost,
            choice(CODES),
            choice(PRODUCT_START_DATES),
            choice(PRODUCT_START_DATES),
        )

    def make_order_line(id_limit: int) -> tuple:
        order_number = perturb_key(f"WO{rng.randrange(id_limit)}")
        date_keys = [
            choice(VALID_DATE_KEYS * 3 + LATE_DATE_KEYS + INVALID_DATE_KEYS)
            for _ in range(3)
        ]
        amount = choice([100, 100, 7, -7, 0, -(2**31), None])
        quantity = choice([1, 2, 2, 2, -1, 0, 30_000, None])
        price = choice([50, 50, 50, 10, 9, 250, 251, -50, 0, -(2**31), None])
        product_key = perturb_key(f"P{rng.randrange(14)}")
        return (
            order_number,
            product_key,
            make_customer_id(75),
            *date_keys,
            amount,
            quantity,
            price,
        )

    def make_demographics() -> tuple:
        key = perturb_key(
            f"{choice(['NAS', 'NAS', 'nAs', '', '', 'NASNAS'])}KV{rng.randrange(70)}"
        )
        return key, choice(EDGE_CASE_BIRTHDATES), choice(GENDERS)

    def make_location() -> tuple:
        return perturb_key(f"K-V-{rng.randrange(70)}"), choice(COUNTRIES)

    def generate_with_duplicates(make_row, count: int) -> list[tuple]:
        rows = [make_row() for _ in range(count)]
        rows += rng.sample(rows, count // 8)
        rng.shuffle(rows)
        return rows

    sources = {
        CUSTOMERS: generate_with_duplicates(lambda: make_customer(60), 110),
        PRODUCTS: generate_with_duplicates(lambda: make_product(12), 60),
        SALES: generate_with_duplicates(lambda: make_order_line(90), 700),
        DEMOGRAPHICS: generate_with_duplicates(make_demographics, 110),
        LOCATIONS: generate_with_duplicates(make_location, 80),
        CATEGORIES: [
            ("AA_BB", "Shelter", "Tents", "Yes"),
            ("cc_dd ", "Shelter ", " Tarps", "yes "),
            ("CC_DD", "shelter", "", "Yes\r"),
            ("EE_FF", None, None, None),
            (" ZZ_ZZ", "Winter", "Skis", " No"),
            (None, "Samples", "None", "No"),
        ],
    }
    tables = {
        **sources,
        CUSTOMER_DELTA: generate_with_duplicates(
            lambda: (*make_customer(70), choice(EXTRACT_DATES)), 80
        ),
        PRODUCT_DELTA: generate_with_duplicates(
            lambda: (*make_product(15), choice(EXTRACT_DATES)), 30
        ),
        SALES_DELTA: generate_with_duplicates(
            lambda: (*make_order_line(120), choice(EXTRACT_DATES)), 90
        ),
        EXTRACT_LINES: _to_csv_lines(sources, rng),
    }
    return {
        **tables,
        EXTRACT_CORRECTIONS: _generate_corrections(tables[EXTRACT_LINES], rng),
    }


def _generate_corrections(lines: list[tuple], rng: random.Random) -> list[tuple]:
    """Generate corrections by sampling valid and malformed lines from the same file.

    Some corrections deliberately target an invalid file name or line number.
    """
    corrections = []
    for file_name, _, line_no, _ in rng.choices(lines, k=2 * len(lines)):
        texts = [line[3] for line in lines if line[0] == file_name]
        text = rng.choice([*rng.choices(texts, k=6), "", "\r", "still;broken", None])
        targets = [(file_name, line_no)] * 9 + [
            (file_name.swapcase(), line_no),
            (file_name, None),
        ]
        corrections.append((len(corrections) - 9, *rng.choice(targets), text))
    return rng.sample(corrections, len(corrections)) + corrections[::7]


def _to_csv_lines(sources: dict[str, list[tuple]], rng: random.Random) -> list[tuple]:
    lines = [
        ("notes/readme.csv", "readme", 1, "a"),
        ("notes/readme.csv", "readme", 2, "b,c"),
    ]
    for table_name, rows in sources.items():
        texts = ["", "\r", "\r\r", " ", "\t", ",", ",,", ",,,", ",,,,,,", ",,,,,,,,"]
        for row in rows:
            fields = ["" if value is None else str(value) for value in row]
            if rng.random() < 0.4:
                fields[rng.randrange(len(fields))] = rng.choice(MALFORMED_FIELDS)
            texts.append(",".join(fields) + rng.choice(["", "\r"]))
        rng.shuffle(texts)
        source, header = source_name(table_name), ",".join("H" * len(rows[0]))
        files = {
            f"crm/{source}_1.csv": [header, *texts[::2], header],
            f"erp a+b%/{source.upper()}_2.CSV": ["", *texts[1::2]],
            f"{source}_3.csv": [header],
        }
        for file_name, content in files.items():
            lines += [
                (file_name, source, line_no, text)
                for line_no, text in enumerate(content, start=1)
            ]
    rng.shuffle(lines)
    return lines
