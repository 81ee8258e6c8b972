"""What it costs to read the warehouse by its SQL names."""

from smeltery.reports.published import query_totals_from_catalog
from smeltery.session import clone_session
from smeltery.warehouse.store import Warehouse
from smeltery.warehouse.table import Table
from tests.support import assert_same_rows, count_shuffled_rows


def test_totals_over_merged_fact_table_shuffle_few_rows(spark, tmp_path):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"})
    warehouse = Warehouse(session, str(tmp_path))

    def create_range_df(num_rows: int, *columns: str):
        return session.range(num_rows, numPartitions=1).selectExpr(*columns)

    def create_sales_df(num_rows: int, amount: int):
        keys = "md5(string(nullif(id, 0))) AS order_number", "id % 2 AS product_key"
        measures = f"{amount}L AS sales_amount", "2 AS quantity"
        return create_range_df(
            num_rows, *keys, "nullif(id % 10, 9) AS customer_key", *measures
        )

    star_tables = {
        "fact_sales": create_sales_df(30_000, 1),
        "dim_customer": create_range_df(
            2000, "id AS customer_key", "'Single' AS marital_status"
        ),
        "dim_product": create_range_df(
            1, "id AS product_key", "'Tents' AS category", "3 AS product_cost"
        ),
    }
    for name, df in star_tables.items():
        warehouse.replace(Table.like("gold", name, df), df)
    updates_df = create_sales_df(500, 11)
    fact_table = Table.like("gold", "fact_sales", updates_df)
    warehouse.publish(
        warehouse.rewrite(fact_table, updates_df.select("order_number"), updates_df)
    )
    warehouse.name_tables("merged_")

    totals_df = query_totals_from_catalog(session, "merged_")
    assert count_shuffled_rows(totals_df) < 30_000 / 5
    assert_same_rows(
        totals_df,
        [
            ("Single", "Tents", 15_000, 17_500, 90_000),
            ("Single", None, 12_000, 14_000, 0),
            (None, None, 3000, 3500, 0),
        ],
    )
