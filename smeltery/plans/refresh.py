"""Resumable full refresh, from CSV extracts to a quality-checked star schema."""

from functools import partial

from smeltery.concurrency import run_concurrently
from smeltery.plans.bronze_load import load_bronze
from smeltery.plans.gold_load import draft_table, load_calendar, load_star
from smeltery.plans.silver_load import load_silver
from smeltery.quality.suites import SILVER_RESULTS, check_silver
from smeltery.schemas import BRONZE, DIM_DATE, FACT_SALES, SILVER, STAR, SourceTables
from smeltery.sources.extracts import Extracts
from smeltery.warehouse.journal import Load
from smeltery.warehouse.store import Warehouse


def create_layers(warehouse: Warehouse) -> None:
    """Create the declared bronze, silver and gold tables if they do not exist."""
    warehouse.create([*BRONZE.values(), *SILVER.values(), *STAR, DIM_DATE])


def refresh(
    load: Load,
    extracts: Extracts,
    max_rejects: int | None = None,
    strict_dates: bool = False,
) -> None:
    """Rebuild all three layers from `extracts` and run the quality checks.

    Pass `Load.begin(...)` for a new load, or `Load.resume(...)` to finish a failed one, skipping
    the tables it has already published. After a failure, every table remains at its last published
    version. Failed quality checks are recorded, but do not drop rows or raise an error.
    """
    warehouse = load.warehouse
    create_layers(warehouse)
    if pending := {
        name: extracts[name]
        for name in extracts
        if not load.has_published(BRONZE[name])
    }:
        load_bronze(load, pending, max_rejects)
    bronze = warehouse.read_layer(BRONZE)
    silver = _load_and_read_silver(load, bronze, strict_dates)
    downstream_tasks = [
        (FACT_SALES, lambda: load_star(load, silver)),
        (DIM_DATE, lambda: load_calendar(load, silver)),
        (SILVER_RESULTS, lambda: check_silver(load, bronze, silver)),
    ]
    run_concurrently(
        warehouse.spark,
        [task for table, task in downstream_tasks if not load.has_published(table)],
    )


def refine(load: Load, bronze: SourceTables, strict_dates: bool = False) -> None:
    """Rebuild silver and the star schema from already typed sources. Resumable like `refresh`."""
    create_layers(load.warehouse)
    silver = _load_and_read_silver(load, bronze, strict_dates)
    if not load.has_published(FACT_SALES):
        load_star(load, silver)


def load_typed_sources(load: Load, sources: SourceTables) -> None:
    """Run `refine` while concurrently publishing the typed `sources` as the bronze layer."""

    def publish_bronze_table(name: str) -> None:
        if not load.has_published(BRONZE[name]):
            load.publish(draft_table(load, BRONZE[name], lambda: sources[name]))

    create_layers(load.warehouse)
    tasks = [
        partial(refine, load, sources),
        *(partial(publish_bronze_table, name) for name in BRONZE),
    ]
    run_concurrently(load.warehouse.spark, tasks)


def _load_and_read_silver(
    load: Load, bronze: SourceTables, strict_dates: bool
) -> SourceTables:
    if pending := [
        name for name, table in SILVER.items() if not load.has_published(table)
    ]:
        load_silver(load, bronze, pending, strict_dates)
    return load.warehouse.read_layer(SILVER)
