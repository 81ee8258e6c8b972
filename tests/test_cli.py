"""End-to-end tests of the warehouse CLI. All extracts are synthetic."""

from datetime import date
from pathlib import Path

import pytest

from smeltery.cli import main
from smeltery.jobs import discover_jobs
from tests.support import assert_same_rows

FULL_DELIVERY = {
    "crm/cust_info.csv": ["1,KV1, Ann ,Berg,S,,2024-01-01"],
    "crm/prd_info.csv": ["7,AA-BB-P1,Tent,4,M ,2023-01-01,"],
    "crm/sales_details.csv": ["WO1,P1,1,20240105,20240107,20240110,,2,10"],
    "erp/CUST_AZ12.csv": ["NASKV1,1990-05-05,F"],
    "erp/LOC_A101.csv": ["KV-1,DE"],
    "erp/PX_CAT_G1V2.csv": ["AA_BB,Shelter,Tents,No"],
}
DAILY_DELIVERY = {
    "sales_details.csv": ["WO2,P1,1,20240209,20240201,20240210,5,1,5", "not a line"]
}


def write_delivery(delivery_dir, files) -> str:
    for name, lines in files.items():
        (delivery_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (delivery_dir / name).write_text("\n".join(["header", *lines]))
    return str(delivery_dir)


def test_load_check_merge_and_query(spark, tmp_path, capsys):
    root = str(tmp_path / "warehouse")

    def run_and_read(*args: str):
        output_path = str(tmp_path / f"result of {args[0]}")
        assert main([*args, "--output", output_path]) == 0
        return spark.read.parquet(output_path)

    assert (
        main(["refresh", root, write_delivery(tmp_path / "full", FULL_DELIVERY)]) == 0
    )
    assert main(["check", root]) == 0
    statement = """SELECT first_name, gender, country, category, sales_amount FROM gold.fact_sales
                   JOIN gold.dim_customer USING (customer_key)
                   JOIN gold.dim_product USING (product_key)"""
    assert_same_rows(
        run_and_read("sql", root, statement),
        [("Ann", "Female", "Germany", "Shelter", 20)],
    )

    daily_dir = write_delivery(tmp_path / "daily", DAILY_DELIVERY)
    for _ in range(2):
        assert main(["merge", root, daily_dir, "--date", "2024-02-10"]) == 0
    trend_df = run_and_read("report", root, "sales_monthly_trend").select(
        "order_month", "ytd_revenue"
    )
    assert_same_rows(trend_df, [(date(2024, 1, 1), 20), (date(2024, 2, 1), 25)])

    row_counts = {row[:2]: row[2] for row in run_and_read("tables", root).collect()}
    assert (
        row_counts["gold", "fact_sales"] == 2
        and row_counts["quarantine", "daily_extract_lines"] == 1
    )

    capsys.readouterr()
    assert main(["check", root]) == 1
    assert "|sales_date_order|1|false|" in capsys.readouterr().out.replace(" ", "")


def test_per_layer_load_export_and_compaction(spark, tmp_path, capsys):
    root = str(tmp_path / "warehouse")
    full_dir = write_delivery(tmp_path / "full", FULL_DELIVERY)

    def run_cli(*args: str) -> list[str]:
        assert main(args) == 0
        return capsys.readouterr().out.replace(" ", "").splitlines()

    run_cli("init", root)
    assert any(
        line.startswith("|erp_loc_a101|1|1|0|")
        for line in run_cli("bronze", root, full_dir)
    )
    for layer in ("silver", "gold", "mart"):
        run_cli(layer, root)
    assert any("|gold|fact_sales|" in line for line in run_cli("journal", root))

    (old_export_path,), (export_path,) = run_cli("export", root), run_cli(
        "export", root
    )
    assert_same_rows(
        spark.read.parquet(export_path).select("year", "sales_amount"), [(2024, 20)]
    )
    obsolete_paths = run_cli("obsolete", root)
    assert old_export_path in obsolete_paths and export_path not in obsolete_paths
    assert not [
        path for path in obsolete_paths if "/bronze/" in path or "/gold/" in path
    ]

    run_cli("compact", root, "export.flat_sales")
    assert export_path in run_cli("obsolete", root)
    assert len(list(tmp_path.glob("warehouse/export/flat_sales/*/year=2024"))) == 3


def test_every_job_is_listed_in_cli_and_readme(capsys):
    assert main(["jobs"]) == 0
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert listed_jobs.keys() == discover_jobs().keys()
    assert [
        name
        for name in listed_jobs
        if f"| `{name}` | {listed_jobs[name]} |" not in readme
    ] == []


def test_snapshot_job_accepts_only_supported_options(spark, awkward, capsys):
    assert main(["job", "dq_birthdate_range", awkward, "--date", "2025-12-31"]) == 0
    assert "1923-12-31" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="does not take --warehouse"):
        main(["job", "dq_birthdate_range", awkward, "--warehouse", "anywhere"])
