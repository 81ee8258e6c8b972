"""Build one golden record per person from all their CRM records and the matching ERP data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    lower,
    nullif,
    struct,
    trim,
    when,
)

from smeltery.functions.codes import agreed_gender, null_if_unknown, coalesce_or_unknown
from smeltery.functions.keys import match_key
from smeltery.functions.text import remove_invisible_chars
from smeltery.identity.clusters import (
    get_customer_key_pairs,
    link_by_attributes,
    assign_master_ids,
)
from smeltery.identity.namesakes import link_by_similar_name
from smeltery.layers.gold import customer_profiles
from smeltery.layers.silver import clean_customer_fields
from smeltery.operators.components import connected_components
from smeltery.operators.joins import lookup
from smeltery.operators.rows import union_by_name, filter_not_null
from smeltery.schemas import SourceTables
from smeltery.scratch import materialize
from smeltery.warehouse.table import BIGINT, DATE, TEXT, Table

# Maximum distinct names for one person, allowing for a married name and a misspelling.
MAX_NAMES_PER_PERSON = 3

PERSON_IDS = Table("gold", "person_ids", {"customer_id": BIGINT, "master_id": BIGINT})
PERSONS = Table(
    "gold",
    "dim_person",
    {
        "master_id": BIGINT,
        "id_count": BIGINT,
        "customer_number": TEXT,
        "first_name": TEXT,
        "last_name": TEXT,
        "marital_status": TEXT,
        "gender": TEXT,
        "birthdate": DATE,
        "country": TEXT,
        "first_seen": DATE,
        "last_seen": DATE,
    },
)


def person_ids(crm_df: DataFrame, silver: SourceTables) -> DataFrame:
    """Map each customer id in the raw CRM records to its person's `master_id`.

    Two ids belong to one person if they have shared a business key without conflicting attributes
    (see `_link_by_shared_key`), or if they are duplicate candidates. Links are transitive.
    """
    edges_df = _link_by_shared_key(crm_df, silver).union(
        link_by_similar_name(customer_profiles(silver))
    )
    return assign_master_ids(crm_df, connected_components(edges_df))


def _link_by_shared_key(crm_df: DataFrame, silver: SourceTables) -> DataFrame:
    """Return edges between customer ids that share a business key and a first name.

    If such a group has conflicts in both last name and birth date, only ids that match on one of
    the two are linked. A key with more than `MAX_NAMES_PER_PERSON` distinct first or last names is
    treated as a placeholder and produces no edges.
    """
    customers_df = (
        filter_not_null(crm_df, "cst_id")
        .groupBy(col("cst_id").alias("customer_id"))
        .agg(
            lower(_latest_non_null(_null_if_blank("cst_firstname"))).alias(
                "first_name"
            ),
            lower(_latest_non_null(_null_if_blank("cst_lastname"))).alias("last_name"),
            _latest_non_null(match_key("cst_key")).alias("customer_number"),
        )
    )
    birthdates_df = _get_most_frequent_erp_values(silver).select(
        "customer_number", "birthdate"
    )
    key_pairs_df = get_customer_key_pairs(crm_df).toDF("customer_id", "key")
    customer_keys_df = lookup(
        key_pairs_df,
        lookup(customers_df, birthdates_df, "customer_number"),
        "customer_id",
        "inner",
    )
    customer_keys_df = materialize(customer_keys_df)

    name_count = greatest(count_distinct("first_name"), count_distinct("last_name"))
    name_counts_df = customer_keys_df.groupBy("key").agg(name_count.alias("names"))
    placeholder_keys_df = name_counts_df.filter(col("names") > MAX_NAMES_PER_PERSON)
    group_cols = ["key", "first_name"]
    match_cols = ("last_name", "birthdate")
    has_conflict = least(*(~F.min(name).eqNullSafe(F.max(name)) for name in match_cols))
    group_flags_df = customer_keys_df.groupBy(*group_cols).agg(
        when(~has_conflict, True).alias("all_alike")
    )
    candidates_df = lookup(
        lookup(customer_keys_df, placeholder_keys_df, "key", "left_anti"),
        group_flags_df,
        group_cols,
        "inner",
    )
    match_tokens = array(
        *(
            concat(lit(name), col(name).cast("string"))
            for name in ("all_alike", *match_cols)
        )
    )
    return link_by_attributes(
        candidates_df.select(
            "customer_id", *group_cols, explode(match_tokens).alias("bond")
        )
    )


def build_golden_records(
    crm_df: DataFrame, silver: SourceTables, person_ids_df: DataFrame
) -> DataFrame:
    """Return one row per `master_id` with the latest non-null value of each attribute.

    Each CRM record is enriched with the ERP data for its own business key, so a birth date stored
    under a person's old key is retained after the key changes.
    """
    enriched_df = clean_customer_fields(crm_df).withColumn(
        "customer_number", match_key("cst_key")
    )
    enriched_df = lookup(
        enriched_df,
        person_ids_df.withColumnRenamed("customer_id", "cst_id"),
        "cst_id",
        "inner",
    )
    enriched_df = lookup(
        enriched_df, _get_most_frequent_erp_values(silver), "customer_number"
    )
    return enriched_df.groupBy("master_id").agg(
        count_distinct("cst_id").alias("id_count"),
        _latest_non_null(_null_if_blank("customer_number")).alias("customer_number"),
        _latest_non_null(_null_if_blank("cst_firstname")).alias("first_name"),
        _latest_non_null(_null_if_blank("cst_lastname")).alias("last_name"),
        coalesce_or_unknown(
            _latest_non_null(null_if_unknown("cst_marital_status"))
        ).alias("marital_status"),
        agreed_gender(
            _latest_non_null(null_if_unknown("cst_gndr")),
            _latest_non_null(col("gender")),
        ).alias("gender"),
        _latest_non_null(col("birthdate")).alias("birthdate"),
        _latest_non_null(col("country")).alias("country"),
        F.min("cst_create_date").alias("first_seen"),
        F.max("cst_create_date").alias("last_seen"),
    )


def _get_most_frequent_erp_values(silver: SourceTables) -> DataFrame:
    """Return gender, birth date and country from each customer number's most frequent ERP rows."""
    customer_number = match_key("cid").alias("customer_number")
    birthdate = col("bdate").alias("birthdate")
    erp_df = union_by_name(
        [
            silver.demographics.select(
                customer_number, null_if_unknown("gen").alias("gender"), birthdate
            ),
            silver.locations.select(
                customer_number, null_if_unknown("cntry").alias("country")
            ),
        ]
    )
    counts_df = (
        erp_df.filter(col("customer_number") != "").groupBy(*erp_df.columns).count()
    )
    return counts_df.groupBy("customer_number").agg(
        *(
            _max_by_non_null(col(name), "count").alias(name)
            for name in ("gender", "birthdate", "country")
        )
    )


def _null_if_blank(col_name: str) -> Column:
    return nullif(trim(remove_invisible_chars(col_name)), lit(""))


def _latest_non_null(value: Column) -> Column:
    return _max_by_non_null(value, "cst_create_date", "cst_id")


def _max_by_non_null(value: Column, *order_cols: str) -> Column:
    """Aggregate to the non-null `value` ranked highest by `order_cols`, then by `value` itself."""
    return F.max(when(value.isNotNull(), struct(*order_cols, value.alias("value"))))[
        "value"
    ]
