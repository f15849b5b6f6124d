"""Jobs that write all tables after a replay, and those after merging customers."""

import os

from steelyard.operators import consolidation, history
from steelyard.plans import jobs
from steelyard.sources.tables import Tables

TABLES = ["materials", "customers", "projects", "stock_movements", "transactions"]


def test_written_tables(spark, root_tiny, scratch_dir):
    t = Tables(spark, root_tiny)
    folder = lambda run: {name: os.path.join(scratch_dir, run, name) for name in TABLES}
    outs, audit = folder("replay"), os.path.join(scratch_dir, "audit")
    outcomes = jobs.replay_change_requests(t, outs, audit)
    for name in TABLES:
        assert spark.read.parquet(outs[name]).schema.simpleString() == t[name].schema.simpleString()
    sales = outcomes.where("outcome = 'accepted'").join(t.api_requests.where("path = '/api/transactions/save'"), "request_id").count()
    assert spark.read.parquet(outs["transactions"]).count() == t.transactions.count() + sales
    assert spark.read.parquet(audit).count() > 0

    outs = folder("merged")
    rows = jobs.consolidate_customers(t, outs)
    left = spark.read.parquet(outs["customers"])
    assert left.count() == rows.where("customer_id = master_id").count()
    assert consolidation.customer_masters(left).where("customer_id != master_id").isEmpty()
    assert spark.read.parquet(outs["projects"]).count() == t.projects.count()


def test_sales_stock_check_takes_repeated_movements_once(spark):
    materials = spark.createDataFrame([(1, "Pipe")], "material_id long, material_name string")
    sales = spark.sql("select 10L as transaction_id, 'Pipe' as material_name, date'2025-03-01' as txn_date, 2.00 as quantity")
    issue = spark.sql("""select 20L as movement_id, 1L as material_id, date'2025-03-01' as movement_date, 2.00 as quantity,
                         'ISSUANCE' as movement_type, 'Sold via transaction' as remarks""")
    rows = history.sales_stock_check(sales, issue.union(issue), materials).collect()
    assert [(r.transaction_id, r.movement_id) for r in rows] == [(10, 20)]


def test_material_history_takes_repeated_movements_once(spark):
    materials = spark.createDataFrame([(1,)], "material_id long")
    far = 1 << 40  # lies in another block of ids than the small ones
    ledger = spark.createDataFrame(
        [(2, 1, "ISSUANCE", 3, "2025-03-01"), (1, 1, "RECEIPT", 5, "2025-03-01"), (far, 1, "ISSUANCE", 4, "2025-03-01"),
         (3, 1, "RECEIPT", 9, "2025-04-02"), (4, 2, "RECEIPT", 7, "2025-03-01")],
        "movement_id long, material_id long, movement_type string, quantity int, day string").selectExpr(
        "movement_id", "material_id", "movement_type", "cast(quantity as decimal(12,2)) as quantity",
        "to_date(day) as movement_date", "1L as project_id", "'' as remarks")
    rows = history.material_history(materials, ledger.union(ledger).union(ledger)).orderBy("movement_date", "movement_id").collect()
    assert [(r.movement_id, r.position, int(r.balance)) for r in rows] == [(1, 1, 5), (2, 2, 2), (far, 3, -2), (3, 1, 7)]
