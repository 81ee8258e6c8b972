"""Read CSV extracts as numbered lines of text.

Spark's CSV reader is too permissive for a load that must account for every line: it drops lines of
spaces, accepts `+5` or `2024-1-5` as valid and cannot report a malformed line's number. The files
are therefore read as text, and `smeltery.layers.bronze` applies the declared schema.

All readers here return the same columns:

    file_name   the file path, relative to the input folder
    block       the start offset of the line's block; a large file is split into many blocks
    position    the line's 1-based position within its block
    is_header   whether it is the first line of its file
    line_text   the line without its trailing LF
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, substr, url_decode, when

from smeltery.files import Folder
from smeltery.operators.ordering import row_number_in_partition
from smeltery.schemas import SOURCE_COLUMNS
from smeltery.session import clone_session

# The raw lines of a batch, keyed by target table name.
Extracts = Mapping[str, DataFrame]
# Sentinel `block` value for a file whose lines are already numbered.
WHOLE_FILE = -1


def source_name(table_name: str) -> str:
    """Return a table's source file prefix: `crm_cust_info` is loaded from `cust_info*.csv`."""
    return table_name.partition("_")[2]


def read_csv_extracts(
    spark: SparkSession, folder: str, complete: bool = False
) -> Extracts:
    """Recursively read the CSV files under `folder`, including compressed ones.

    Files are matched case-insensitively by source name. A source with no files yields an empty
    DataFrame. Set `complete` to raise an error instead, so a missing file cannot empty its table.
    """
    extracts = {
        name: read_lines(
            spark, folder, _case_insensitive_glob(f"{source_name(name)}*.csv*")
        )
        for name in SOURCE_COLUMNS
    }
    if complete and (
        missing := [name for name in extracts if not extracts[name].inputFiles()]
    ):
        raise FileNotFoundError(
            f"{folder} has no files of {', '.join(map(source_name, missing))}"
        )
    return extracts


def extracts_from_line_table(lines_df: DataFrame, *passthrough_cols: str) -> Extracts:
    """Split a table of file_name, source_name, line_no and line_text into per-source extracts."""
    return {
        name: lines_df.filter(col("source_name") == source_name(name)).select(
            "file_name",
            lit(WHOLE_FILE).cast("bigint").alias("block"),
            col("line_no").alias("position"),
            (col("line_no") == 1).alias("is_header"),
            "line_text",
            *passthrough_cols,
        )
        for name in SOURCE_COLUMNS
    }


def read_lines(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read the lines of all files under `folder` whose name matches the glob `pattern`."""
    input_folder = Folder(spark, folder)
    text_df = _session_without_block_packing(spark).read.text(
        input_folder.path,
        lineSep="\n",
        pathGlobFilter=pattern,
        recursiveFileLookup=True,
    )
    # URL decoding is expensive and runs per line, so apply it only to percent-encoded paths.
    encoded_path = substr(
        "_metadata.file_path", lit(len(input_folder.uri.rstrip("/")) + 2)
    )
    decoded_path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    return text_df.select(
        when(encoded_path.contains("%"), decoded_path)
        .otherwise(encoded_path)
        .alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        row_number_in_partition().alias("position"),
        col("value").alias("line_text"),
    ).withColumn("is_header", (col("block") == 0) & (col("position") == 1))


def _session_without_block_packing(spark: SparkSession) -> SparkSession:
    """Return a cloned session that never packs multiple file blocks into one partition.

    A line's row number in its partition then equals its position in its block, so numbering needs
    no shuffle or Python UDF.
    """
    block_size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    session = clone_session(spark, {"spark.sql.files.openCostInBytes": block_size})
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return session


def _case_insensitive_glob(pattern: str) -> str:
    return "".join(
        f"[{char}{char.upper()}]" if char.isalpha() else char for char in pattern
    )
