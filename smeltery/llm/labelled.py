"""Size-bounded sampling of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    replace,
    xxhash64,
)

from smeltery.llm.tasks import select_id_and_text
from smeltery.operators.joins import lookup


def is_in_fold(fold: int, num_folds: int) -> Column:
    """Check if the CRC-32 of the `doc_id` string modulo `num_folds` is `fold`; false for null."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(False))


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_documents: int,
    max_bytes: int,
    line_overhead_bytes: int = 0,
) -> DataFrame:
    """Return a deterministic sample of labelled `docs` as `draw` (text hash), `label` and `text`.

    The sample has at most `max_documents` distinct, untruncated texts and at most `max_bytes`,
    counting an extra `line_overhead_bytes` per line. Conflicting labels for a text are resolved by
    majority vote, with ties going to 1. Labels other than 0 and 1, including null, and labels with
    no matching document are ignored.
    """
    doc_labels = labels.select(
        col("doc_id").cast("long"), col(label_col).cast("int").alias("label")
    )
    texts = select_id_and_text(docs).withColumn("draw", xxhash64("text"))
    size = octet_length("text").cast("long")
    if line_overhead_bytes:
        size += line_overhead_bytes * (
            size - octet_length(replace("text", lit("\n"))) + 1
        )
    doc_sizes = texts.select("doc_id", "draw", size.alias("size"))
    candidates = (
        lookup(
            doc_sizes,
            doc_labels.filter(col("label").isin(0, 1)).distinct(),
            "doc_id",
            "inner",
        )
        .groupBy("draw")
        .agg(
            (avg("label") >= 0.5).cast("int").alias("label"),
            F.max("size").alias("size"),
        )
        .filter(col("size") <= max_bytes)
        .orderBy("draw")
        .limit(max_documents)
    )
    within_budget = F.sum("size").over(Window.orderBy("draw")) <= max_bytes
    sampled_keys = (
        candidates.withColumn("fits", within_budget)
        .filter("fits")
        .select("draw", "label")
    )
    # Broadcast the sampled keys to avoid shuffling the corpus. The limit above bounds their size.
    sample = texts.join(broadcast(sampled_keys), "draw")
    return sample.select("draw", "label", "text").dropDuplicates(["draw"])
