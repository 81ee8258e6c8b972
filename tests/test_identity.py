"""Tests for customer identity resolution. All customer records are synthetic."""

from datetime import date
from itertools import combinations, product

from smeltery.identity.golden import PERSON_IDS
from smeltery.identity.jobs import customer_golden_record
from smeltery.identity.namesakes import find_duplicate_candidates, link_by_similar_name
from smeltery.operators.rows import create_small_df
from smeltery.schemas import CUSTOMERS, DEMOGRAPHICS, LOCATIONS
from smeltery.warehouse.table import BIGINT, DATE, TEXT
from tests.support import assert_same_rows, get_executed_plan, write_snapshot

BIRTHDATE = date(1990, 5, 5)


def is_within_one_edit(left: str, right: str) -> bool:
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    return bool({left, left[1:]} & {right, right[1:]})


def test_finds_all_name_pairs_within_edit_distance_one(shuffling):
    names = [
        "".join(chars) for size in (1, 2, 3) for chars in product("aя😀", repeat=size)
    ]
    names += ["aя", "aя", "x" * 1500 + "a", "x" * 1500 + "b", "x" * 1499 + "ba"]
    profiles_df = create_small_df(
        shuffling,
        {
            "customer_id": BIGINT,
            "birthdate": DATE,
            "first_name": TEXT,
            "last_name": TEXT,
        },
        [
            (customer_id, BIRTHDATE, "Ann", name)
            for customer_id, name in enumerate(names)
        ],
    )
    expected = [
        (left_id, right_id, int(left_name != right_name))
        for (left_id, left_name), (right_id, right_name) in combinations(
            enumerate(names), 2
        )
        if is_within_one_edit(left_name, right_name)
    ]
    assert_same_rows(find_duplicate_candidates(profiles_df), expected)


def test_golden_record_uses_latest_known_values(spark, warehouse, tmp_path):
    def year_start(year: int) -> date:
        return date(year, 1, 1)

    tables = {
        CUSTOMERS: [
            (1, "KV1", "Ann", "Berg", "S", None, year_start(2020)),
            (2, "kv1 ", "ann", None, "M", None, year_start(2021)),
            (2, "KV2", " Ann", None, None, None, year_start(2023)),
            (3, "KV3", "Ann", "Burg", None, "?", year_start(2022)),
            (4, "GUEST", "Bo", "Lind", None, "M", year_start(2020)),
            (5, "GUEST", "Cy", "Lind", None, None, None),
            (None, "KV1", "Ann", "Nobody", "S", "M", year_start(2025)),
        ],
        DEMOGRAPHICS: [("NASKV1", BIRTHDATE, "F"), ("KV3", BIRTHDATE, None)],
        LOCATIONS: [
            ("KV-1", "US"),
            ("KV-3", "DE"),
            ("KV-3", "de"),
            ("KV-3", "UK"),
            ("KV-2", ""),
        ],
    }
    golden_df = customer_golden_record(
        spark, write_snapshot(tmp_path, tables), warehouse.root.path
    )
    ann_attributes = ("KV2", "Ann", "Burg", "Married", "Female", BIRTHDATE, "Germany")
    assert_same_rows(
        golden_df,
        [
            (1, 3, *ann_attributes, year_start(2020), year_start(2023)),
            (
                4,
                1,
                "GUEST",
                "Bo",
                "Lind",
                "Unknown",
                "Male",
                None,
                None,
                year_start(2020),
                year_start(2020),
            ),
            (5, 1, "GUEST", "Cy", "Lind", "Unknown", "Unknown", None, None, None, None),
        ],
    )
    assert_same_rows(
        warehouse.read(PERSON_IDS), [(1, 1), (2, 1), (3, 1), (4, 4), (5, 5)]
    )


def test_every_id_belongs_to_exactly_one_golden_record(
    shuffling, awkward, awkward_rows
):
    customer_ids = {record[0] for record in awkward_rows[CUSTOMERS]} - {None}
    golden_records = customer_golden_record(shuffling, awkward).collect()
    assert (
        sum(record.id_count for record in golden_records)
        == len(customer_ids)
        > len(golden_records)
    )
    assert len({record.master_id for record in golden_records} & customer_ids) == len(
        golden_records
    )


def test_unrelated_customers_sharing_a_historical_key_are_not_merged(
    spark, warehouse, tmp_path
):
    people = [("GUEST", "Berg", 1950), ("GUEST", "Okafor", 2001)]
    people += [
        ("NONE", last_name, None)
        for last_name in ("Diaz", "Diaz", "Ito", "Khan", "Novak")
    ]
    people += [
        ("OLD", "Lind", 1980),
        ("OLD", "Moreau", 1980),
        ("OLDER", "Rossi", 1970),
        ("OLDER", "Rosi", None),
    ]
    tables = {CUSTOMERS: [], DEMOGRAPHICS: []}
    for customer_id, (previous_key, last_name, birth_year) in enumerate(people):
        for key, year in ((previous_key, 2020), (f"KV{customer_id}", 2024)):
            tables[CUSTOMERS].append(
                (customer_id, key, "Ann", last_name, None, None, date(year, 1, 1))
            )
        tables[DEMOGRAPHICS].append(
            (f"KV{customer_id}", birth_year and date(birth_year, 1, 1), None)
        )
    customer_golden_record(spark, write_snapshot(tmp_path, tables), warehouse.root.path)
    assert_same_rows(
        warehouse.read(PERSON_IDS), enumerate([0, 1, 2, 3, 4, 5, 6, 7, 7, 9, 9])
    )


def test_name_patterns_are_not_broadcast(spark):
    profiles_df = create_small_df(
        spark,
        {
            "customer_id": BIGINT,
            "birthdate": DATE,
            "first_name": TEXT,
            "last_name": TEXT,
        },
        [
            (customer_id, BIRTHDATE, "Ann", name)
            for customer_id, name in enumerate(["Berg", "Burg", "Lind"])
        ],
    )
    links_df = link_by_similar_name(profiles_df)
    assert "Broadcast" not in get_executed_plan(links_df)
    assert_same_rows(links_df, [(0, 0), (1, 1), (2, 2), (0, 1)])
