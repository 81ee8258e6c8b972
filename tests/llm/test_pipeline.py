"""Tests for the corpus pipeline stages. The password in the test corpus is fake."""

import numpy as np
from pyspark.sql.functions import length

import corpus_pipeline
from smeltery.scratch import materialize
from tests.llm.corpus import documents, junk, labels, generate_prose


def write_corpus(spark, data_dir, doc_rows, label_rows) -> str:
    docs_df = documents(spark, doc_rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels(spark, "quality", label_rows).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    rows = [
        (i, generate_prose(20, i) if i % 4 else junk(9, i), ["a", "b", None][i % 3])
        for i in range(80)
    ]
    high_quality_ids = {doc_id for doc_id in range(80) if doc_id % 4}
    rows += [
        (80, f"{generate_prose(20, 1)} More.", "a"),
        rows[2],
        (81, None, None),
        (82, "", "a"),
    ]
    rows += [
        (
            83,
            f"{generate_prose(30, 83)} Its password=sesame99 is {generate_prose(9, 84)}",
            "a",
        )
    ]
    rows += [(None, generate_prose(3000, 85), "a")]
    data_dir = write_corpus(
        spark, tmp_path, rows, [(i, int(i in high_quality_ids)) for i in range(80)]
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes, results = docs_df.dtypes, {}
    for stage_name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        results[stage_name] = docs_df.collect()

    def get_doc_ids(stage_name: str) -> list[int]:
        return sorted(
            -1 if row.doc_id is None else row.doc_id for row in results[stage_name]
        )

    assert get_doc_ids("quality") == sorted([-1, *high_quality_ids, 2, 80, 83])
    assert (
        get_doc_ids("near_duplicates")
        == get_doc_ids("secrets")
        == sorted([-1, *high_quality_ids, 83])
    )
    (redacted_row,) = set(results["secrets"]) - set(results["near_duplicates"])
    assert "password=[SECRET] is" in redacted_row.text
    assert all(
        row.n_chars == len(row.text) for row in results["secrets"] + results["mixing"]
    )
    words_before, words_after = (
        sum(len(row.text.split()) for row in results[name])
        for name in ("secrets", "mixing")
    )
    assert abs(words_after - 1.5 * words_before) < 100
    token_ids = np.frombuffer(b"".join(row.ids for row in results["packing"]), "<u4")
    assert (token_ids == 1).sum() == len(results["mixing"])


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns
