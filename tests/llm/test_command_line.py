"""Tests for the corpus jobs CLI. The password in the test data is fake."""

import pytest
from pyspark.errors import AnalysisException

from smeltery.llm.cli import JOBS, main
from tests.llm.corpus import documents
from tests.support import assert_same_rows


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)


def test_job_writes_output_and_refuses_to_overwrite(spark, tmp_path):
    rows = [(1, "Its password=sesame99 is known."), (2, "Nothing to hide."), (3, None)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    args = ["secret_findings", str(tmp_path), f"{tmp_path}/found"]
    main(args)
    with pytest.raises(AnalysisException, match="already exists"):
        main(args)
    result_df = spark.read.parquet(f"{tmp_path}/found")
    assert_same_rows(result_df.select("doc_id", "n_assign"), [(1, 1), (2, 0), (3, 0)])
