from pyspark.sql import functions as F

from steelyard.operators import panel
from steelyard.sources.tables import Tables

from .oracle import assert_same


def test_monthly_movements_matches_sql(spark, root_small):
    t = Tables(spark, root_small)
    assert_same(panel.monthly_movements(t.stock_movements), root_small, panel.MONTHLY_MOVEMENTS_SQL)


def test_month_grid_matches_sql(spark, root_small):
    t = Tables(spark, root_small)
    assert_same(panel.month_grid(t.materials, t.stock_movements), root_small, panel.MONTH_GRID_SQL)


def test_running_inventory_matches_sql(spark, root_small):
    t = Tables(spark, root_small)
    df = panel.running_inventory(t.materials, t.stock_movements)
    assert_same(df.select("material_id", "period_month", "inventory_balance", "inventory_value"),
                root_small, panel.RUNNING_INVENTORY_SQL)


def test_active_projects_matches_sql(spark, root_small):
    t = Tables(spark, root_small)
    df = panel.active_projects_by_month(t.projects, panel.panel_months(t.stock_movements))
    assert_same(df, root_small, panel.ACTIVE_PROJECTS_BY_MONTH_SQL)


def test_monthly_demand_matches_sql(spark, root_small):
    t = Tables(spark, root_small)
    df = panel.monthly_demand(t.materials, t.stock_movements, t.transactions, t.projects)
    n = assert_same(df, root_small, panel.MONTHLY_DEMAND_SQL)
    assert n > 0


def test_floor_applies_after_summing(spark):
    materials = spark.createDataFrame(
        [(1, "MAT-0001", "Plate", "pcs", 2.0)],
        "material_id long, material_code string, material_name string, unit string, unit_cost double"
    ).withColumn("unit_cost", F.col("unit_cost").cast("decimal(12,2)"))
    rows = [(1, 1, "ISSUANCE", 5, "2024-01-10"), (2, 1, "RECEIPT", 3, "2024-02-10"),
            (3, 1, "RECEIPT", 4, "2024-03-10")]
    mv = (spark.createDataFrame(rows, "movement_id long, material_id long, movement_type string, q int, d string")
          .select("movement_id", "material_id", "movement_type",
                  F.col("q").cast("decimal(12,2)").alias("quantity"),
                  F.to_date("d").alias("movement_date")))
    out = panel.running_inventory(materials, mv).orderBy("period_month").collect()
    assert [float(r.inventory_balance) for r in out] == [0.0, 0.0, 2.0]
    assert [float(r.inventory_value) for r in out] == [0.0, 0.0, 4.0]


def test_gap_month_has_zero_demand(spark):
    materials = spark.createDataFrame([(1, 1.0)], "material_id long, unit_cost double").withColumn(
        "unit_cost", F.col("unit_cost").cast("decimal(12,2)"))
    mv = (spark.createDataFrame([(1, 1, "ISSUANCE", 2, "2024-01-05"), (2, 1, "ISSUANCE", 3, "2024-03-05")],
                                "movement_id long, material_id long, movement_type string, q int, d string")
          .select("movement_id", "material_id", "movement_type",
                  F.col("q").cast("decimal(12,2)").alias("quantity"), F.to_date("d").alias("movement_date")))
    out = panel.running_inventory(materials, mv).orderBy("period_month").collect()
    assert [str(r.period_month) for r in out] == ["2024-01-01", "2024-02-01", "2024-03-01"]
    assert [float(r.demand_qty) for r in out] == [2.0, 0.0, 3.0]


def test_project_overlap_counts_each_touched_month(spark):
    projects = spark.createDataFrame([(1, "2024-01-31", "2024-03-01"), (2, "2024-02-20", None),
                                      (3, "2024-03-05", "2024-01-10")],
                                     "project_id long, s string, e string").select(
        "project_id", F.to_date("s").alias("start_date"), F.to_date("e").alias("end_date"))
    months = spark.createDataFrame([("2024-01-01",), ("2024-02-01",), ("2024-03-01",), ("2024-04-01",)],
                                   "m string").select(F.to_date("m").alias("period_month"))
    out = {str(r.period_month): r.active_projects
           for r in panel.active_projects_by_month(projects, months).collect()}
    assert out == {"2024-01-01": 1, "2024-02-01": 2, "2024-03-01": 2, "2024-04-01": 1}
