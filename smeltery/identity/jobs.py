"""Customer identity resolution jobs that run on a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.identity import golden
from smeltery.identity.clusters import cluster_by_shared_keys
from smeltery.identity.namesakes import find_duplicate_candidates
from smeltery.layers.gold import customer_profiles
from smeltery.layers.silver import build_silver_from_snapshot
from smeltery.sources.snapshot import read_sources
from smeltery.warehouse.store import Warehouse


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customer ids whose records share business keys, directly or transitively."""
    return cluster_by_shared_keys(read_sources(spark, folder).customers)


def customer_duplicate_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer pairs with the same birth date and first name and a similar last name."""
    return find_duplicate_candidates(
        customer_profiles(build_silver_from_snapshot(spark, folder))
    )


def customer_golden_record(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Publish one golden record per person, along with the customer id to master id mapping."""
    warehouse = Warehouse.at(spark, root)
    crm_df = read_sources(spark, folder).customers
    silver = build_silver_from_snapshot(spark, folder)
    person_ids_draft = warehouse.write(
        golden.PERSON_IDS, golden.person_ids(crm_df, silver)
    )
    persons_df = golden.build_golden_records(
        crm_df, silver, warehouse.read_draft(person_ids_draft)
    )
    warehouse.publish(person_ids_draft, warehouse.write(golden.PERSONS, persons_df))
    return warehouse.read(golden.PERSONS)
