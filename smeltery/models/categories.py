"""Predict a product's category from its name with a decision list (Yarowsky, 1994).

A name is assigned the category of its most predictive word. The model consists only of word counts
per category, so a labelled product's own label can be subtracted exactly. This leave-one-out
prediction is independent of the label, so a mismatch suggests a miscategorised product.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    lower,
    md5,
    row_number,
    split,
    struct,
    to_json,
    unhex,
)

from smeltery.functions.keys import match_key
from smeltery.operators.joins import lookup, salted_lookup
from smeltery.operators.rows import filter_not_null
from smeltery.scratch import materialize_with_metrics

MIN_LABELLED = 10
# Added to each word's count, so that a word seen once or twice does not get high confidence.
SMOOTHING_COUNT = 2


def suggest_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each silver product with its ERP category (`listed_id`), if any, and `suggested_id`."""
    category_ids = categories.select(match_key("id").alias("listed_id")).distinct()
    labelled = lookup(
        products.withColumn("_category", match_key("cat_id")),
        category_ids.withColumn("_category", col("listed_id")),
        "_category",
    ).select("prd_id", "prd_key", "prd_nm", "listed_id")
    # Products with the same name and label get the same suggestion, so they share a join key.
    name_label_hash = unhex(md5(to_json(struct("prd_nm", "listed_id"))))
    keyed_products, metrics = materialize_with_metrics(
        labelled.withColumn("case", name_label_hash), labels=count("listed_id")
    )
    if metrics["labels"] < MIN_LABELLED:
        return keyed_products.drop("case").withColumn(
            "suggested_id", lit(None).cast("string")
        )

    # Add an empty token to every name, so that the largest category serves as the fallback.
    name_words = split(lower(coalesce("prd_nm", lit(""))), r"[^\p{L}\p{N}]+")
    words = keyed_products.select(
        "case", "listed_id", explode(array_union(name_words, lit([""]))).alias("word")
    )
    has_label = isnotnull("listed_id").cast("int")
    other_votes = col("votes") - col("candidate").eqNullSafe(col("listed_id")).cast(
        "int"
    )
    confidence = other_votes / (col("uses") - has_label + SMOOTHING_COUNT)
    suggestions = (
        salted_lookup(words, _get_top_categories(words), "word", "inner")
        .filter(other_votes > 0)
        .groupBy("case")
        .agg(F.max(struct(confidence, "candidate"))["candidate"].alias("suggested_id"))
    )
    return lookup(keyed_products, suggestions, "case").drop("case")


def _get_top_categories(words: DataFrame) -> DataFrame:
    """Return each word's `uses` and top two categories, as leaving one label out can swap them."""
    word_window = Window.partitionBy("word")
    rank_window = word_window.orderBy(desc("votes"), desc("candidate"))
    return (
        filter_not_null(words, "listed_id")
        .groupBy("word", col("listed_id").alias("candidate"))
        .agg(count("*").alias("votes"))
        .withColumn("uses", F.sum("votes").over(word_window))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= 2)
    )
