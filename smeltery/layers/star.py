"""Star schema read interface for reports, backed by published tables or derived from silver."""

from datetime import date
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from smeltery.concurrency import run_concurrently
from smeltery.functions.keys import match_key
from smeltery.layers import gold
from smeltery.layers.silver import build_silver_from_snapshot
from smeltery.operators.joins import semi_join, salted_lookups
from smeltery.schemas import DIM_CUSTOMER, DIM_PRODUCT, STAR, SourceTables
from smeltery.scratch import materialize
from smeltery.sources.snapshot import DEFAULT_LOAD_DATE
from smeltery.warehouse.store import Warehouse


class Star(Protocol):
    """The customer and product dimensions, and the sales fact that references them."""

    customers: DataFrame
    products: DataFrame

    def sales(self, *columns: str) -> DataFrame:
        """Return all fact rows with the requested fact and dimension columns."""


class PublishedStar:
    """A warehouse's published star schema, read from a single release."""

    def __init__(self, warehouse: Warehouse):
        self.customers, self.products, self._fact = warehouse.read_together(*STAR)

    def sales(self, *columns: str) -> DataFrame:
        lookups = {}
        for key, dim_df in (
            ("product_key", self.products),
            ("customer_key", self.customers),
        ):
            if attributes := [
                name for name in dim_df.drop(key).columns if name in columns
            ]:
                lookups[key] = dim_df.select(key, *attributes)
        return salted_lookups(self._fact, lookups).select(*columns)


class DerivedStar:
    """The star schema that a load of `silver` would publish, computed lazily.

    A dimension is sorted and assigned surrogate keys only if its key is requested. If none of its
    columns are requested, duplicate business keys still cause join fan-out, so only those few rows
    are joined, which avoids shuffling the sales.
    """

    def __init__(self, silver: SourceTables):
        self._silver = silver

    @cached_property
    def customers(self) -> DataFrame:
        return gold.build_customer_dimension(self._silver)

    @cached_property
    def products(self) -> DataFrame:
        return gold.product_dimension(self._silver)

    def sales(self, *columns: str) -> DataFrame:
        sales_df = self._silver.sales
        dimensions = run_concurrently(
            sales_df.sparkSession,
            [
                lambda: self._customers_with(DIM_CUSTOMER.columns.keys() & columns),
                lambda: self._products_with(DIM_PRODUCT.columns.keys() & columns),
            ],
        )
        return gold.build_sales_fact(sales_df, *dimensions, columns)

    def _customers_with(self, columns: set[str]) -> DataFrame:
        if "customer_key" in columns:
            return self.customers
        return _materialize_lookup(
            gold.customer_profiles(self._silver), "customer_id", columns
        )

    def _products_with(self, columns: set[str]) -> DataFrame:
        if "product_key" in columns:
            return self.products
        profiles_df = gold.product_profiles(self._silver)
        if not columns:
            profiles_df = profiles_df.withColumn(
                "product_number", match_key("product_number")
            )
        return _materialize_lookup(profiles_df, "product_number", columns)


def _materialize_lookup(
    profiles_df: DataFrame, business_key: str, columns: set[str]
) -> DataFrame:
    lookup_df = profiles_df.select(*sorted({business_key, *columns}))
    if not columns:
        duplicate_keys_df = (
            lookup_df.groupBy(business_key).count().filter(col("count") > 1)
        )
        lookup_df = semi_join(lookup_df, duplicate_keys_df.select(business_key))
    return materialize(lookup_df)


def build_star_from_snapshot(
    spark: SparkSession, folder: str, load_date: date = DEFAULT_LOAD_DATE
) -> Star:
    """Build the star schema directly from a snapshot, without publishing it."""
    return DerivedStar(build_silver_from_snapshot(spark, folder, load_date))
