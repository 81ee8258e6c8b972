"""Five-stage `smeltery.llm` pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the corpus directory. All stages but
the last preserve the input columns, including any extra ones, and empty input yields empty output.
See the individual operators for details on edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from smeltery.llm import jobs
from smeltery.llm.jaccard import drop_near_duplicates
from smeltery.llm.mixing import build_mixed_documents, plan_mix, cycle_weights
from smeltery.llm.quality import filter_by_quality_score
from smeltery.llm.secret_scan import mask_secrets, train_randomness_model
from smeltery.scratch import short_lived_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or blank texts and those rejected by the classifier trained on `sf_dir` labels."""
    return filter_by_quality_score(docs, jobs.quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Rows with no words or no id are always kept."""
    return drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the text column. No rows are dropped, and null texts stay null."""
    return _update_char_counts(mask_secrets(docs, train_randomness_model(docs)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target weight.

    Texts with no words are dropped. A document sampled twice yields two rows with the same id.
    """
    plan = plan_mix(docs, cycle_weights(*jobs.SOURCE_WEIGHTS), jobs.MIX_VOLUME)
    return _update_char_counts(build_mixed_documents(plan))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split all rows, even duplicate or empty ones, into 2048-token sequence chunks with ids."""
    return jobs.pieces_with_checksums(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("secrets", hide_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents in `sf_dir`, materializing each result as a shared table."""
    docs = jobs.corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with short_lived_tables() as persist:
            docs = persist(stage(spark, docs, sf_dir))
    return docs


def _update_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", coalesce(length, "n_chars"))
