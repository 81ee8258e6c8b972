"""As-of join: match each row to the version of a record that was effective on the row's date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnull, lead, lit, max_by, row_number

from smeltery.operators.joins import salted_lookup
from smeltery.operators.rows import filter_not_null
from smeltery.operators.versions import latest_per_key
from smeltery.scratch import materialize, materialize_with_metrics

# Maximum number of a key's versions that each row is compared with.
VERSIONS_PER_PAGE = 64


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    on: str,
    day: str,
    start: str,
    versions_per_page: int = VERSIONS_PER_PAGE,
) -> DataFrame:
    """Add the other columns of the version with the latest `start` on or before each row's `day`.

    Every row is returned exactly once, with nulls if no version was effective yet. Ties on `start`
    go to the version with the greatest values, comparing columns from left to right.

    `df` is neither sorted by day nor grouped. Versions are first deduplicated to one per key and
    day, which bounds each window partition by the number of days. Long timelines are then split
    into pages and rows look up their page first, so a hot key does not compare every row with
    every version.
    """
    daily_versions = latest_per_key(
        filter_not_null(versions, on, start), [on, start], []
    )
    version_window = Window.partitionBy(on).orderBy("_from")
    timeline, metrics = materialize_with_metrics(
        daily_versions.withColumnRenamed(start, "_from").withColumns(
            {
                "_until": lead("_from").over(version_window),
                "_page": floor(
                    (row_number().over(version_window) - 1) / versions_per_page
                ),
            }
        ),
        last_page=F.max("_page"),
    )
    is_effective = (col("_from") <= col(day)) & (
        isnull("_until") | (col(day) < col("_until"))
    )

    def join_effective_period(
        left_df: DataFrame, periods: DataFrame, *join_keys: str
    ) -> DataFrame:
        return salted_lookup(left_df, periods, join_keys, where=is_effective).drop(
            "_from", "_until"
        )

    if metrics["last_page"]:
        later_pages = (
            timeline.filter(col("_page") > 0)
            .groupBy(on, "_page")
            .agg(
                F.min("_from").alias("_from"), max_by("_until", "_from").alias("_until")
            )
        )
        paged_df = join_effective_period(df, materialize(later_pages), on).fillna(
            {"_page": 0}
        )
    else:
        paged_df = df.withColumn("_page", lit(0).cast("bigint"))
    return join_effective_period(paged_df, timeline, on, "_page").drop("_page")
