"""Jobs that load a warehouse from a snapshot directory and then apply corrections or erasures.

Each job uses the warehouse at `root`, or creates one in the shared scratch space. The initial load
is skipped if the warehouse already has its tables, so reruns are idempotent.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from smeltery.plans.bronze_load import load_bronze
from smeltery.plans.refresh import load_typed_sources
from smeltery.schemas import FACT_SALES, REJECTED_LINES
from smeltery.scratch import short_lived_tables
from smeltery.sources.extracts import extracts_from_line_table
from smeltery.sources.snapshot import (
    DEFAULT_LOAD_DATE,
    EXTRACT_CORRECTIONS,
    EXTRACT_LINES,
    read_sources,
    read_table,
)
from smeltery.stewardship.erasure import erase_inactive_customers
from smeltery.stewardship.replay import get_quarantine_outcomes, replay_corrections
from smeltery.warehouse.journal import Load
from smeltery.warehouse.store import Warehouse

log = logging.getLogger(__name__)

DEFAULT_ERASURE_CUTOFF = date(2023, 1, 1)


def quarantine_replay(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Replay corrections for quarantined extract lines and return the outcome of each line."""
    warehouse = Warehouse.at(spark, root)
    if not warehouse.has(REJECTED_LINES):
        extracts = extracts_from_line_table(read_table(spark, folder, EXTRACT_LINES))
        load_bronze(Load.begin(warehouse, DEFAULT_LOAD_DATE), extracts)
    replay_corrections(warehouse, read_table(spark, folder, EXTRACT_CORRECTIONS))
    return get_quarantine_outcomes(warehouse)


def customer_data_erasure(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    cutoff: date = DEFAULT_ERASURE_CUTOFF,
) -> DataFrame:
    """Erase customers inactive since `cutoff` from all layers and return the erasure report."""
    warehouse = Warehouse.at(spark, root)
    if not warehouse.mark(FACT_SALES.full_name):
        # Clean up the load's intermediate tables, which also contain personal data.
        with short_lived_tables():
            load_typed_sources(
                Load.begin(warehouse, DEFAULT_LOAD_DATE), read_sources(spark, folder)
            )
    result = erase_inactive_customers(warehouse, cutoff)
    for stale_folder in result.folders_to_delete:
        log.warning(
            "%s is from an earlier run and may hold erased data; delete it",
            stale_folder,
        )
    return result.report
