"""The material-by-month demand panel built from the stock ledger.

Each panel row is one material and one calendar month (its first day) between
the months of the earliest and the latest movement. The measures are the
month's issued quantity (demand), the month-end ledger balance and its value,
the company-wide number of sales in the month and the number of projects
running during it.

Scale notes: the ledger is reduced to one row per material and month before
it meets the grid, so the grid (materials x months) is the widest input of
the window; the calendar-sized tables (months, monthly sales counts, monthly
project counts) are bounded by the number of months spanned and are joined
by broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize



def _one_month():
    return F.expr("interval 1 month")


def _zero_qty():
    return F.lit(0).cast("decimal(12,2)")


def _month(c: str):
    return F.trunc(F.col(c), "MM")


def monthly_movements(movements: DataFrame, *more: Column) -> DataFrame:
    """Issued and received quantity per material and calendar month with movements.

    ``movements`` must hold one row per movement_id. The type is matched
    exactly; a type absent in a month sums to 0. ``more`` aggregates may follow.
    """
    qty = F.col("quantity")
    kind = F.col("movement_type")
    return (movements
            .groupBy("material_id", _month("movement_date").alias("period_month"))
            .agg(F.sum(F.when(kind == "ISSUANCE", qty).otherwise(_zero_qty())).alias("issued"),
                 F.sum(F.when(kind == "RECEIPT", qty).otherwise(_zero_qty())).alias("received"), *more))


def monthly_totals(movements: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """``monthly_movements`` with the highest movement_id counted, added to the totals of earlier rows.

    Totals can be stored and continued: give the stored ones as ``before`` and
    only ledger rows that they don't hold yet as ``movements``, whatever months
    these are dated in. Balances are running sums of totals, so a backfilled
    row moves every later balance of its material.
    """
    fresh = monthly_movements(movements, F.max("movement_id").alias("last_movement_id"))
    parts = fresh if before is None else before.select(fresh.columns).unionByName(fresh)
    return parts.groupBy("material_id", "period_month").agg(
        F.sum("issued").cast("decimal(22,2)").alias("issued"), F.sum("received").cast("decimal(22,2)").alias("received"),
        F.max("last_movement_id").alias("last_movement_id"))


def month_range(movements: DataFrame):
    """Scalar-subquery column: struct(lo, hi) of the first and last movement month.

    ``movements`` may also be the monthly aggregate (with ``period_month``),
    which lets a plan that already aggregates the ledger reuse that
    aggregate instead of scanning the ledger again.
    """
    if "period_month" in movements.columns:
        return movements.select(F.struct(F.min("period_month").alias("lo"),
                                         F.max("period_month").alias("hi"))).scalar()
    return movements.select(F.struct(F.trunc(F.min("movement_date"), "MM").alias("lo"),
                                     F.trunc(F.max("movement_date"), "MM").alias("hi"))).scalar()


def month_sequence(movements: DataFrame):
    """Array of the first days of every month from the earliest to the latest movement."""
    r = month_range(movements)
    return F.sequence(r.getField("lo"), r.getField("hi"), _one_month())


def panel_months(movements: DataFrame) -> DataFrame:
    """First day of every month from the earliest to the latest movement month.

    One aggregate row of the ledger's date range, exploded into the calendar;
    the result is bounded by the months spanned. Empty without movements.
    """
    bounds = movements.agg(F.min("movement_date").alias("lo"), F.max("movement_date").alias("hi"))
    return bounds.select(F.explode(F.sequence(F.trunc("lo", "MM"), F.trunc("hi", "MM"), _one_month()))
                         .alias("period_month"))


def month_grid(materials: DataFrame, movements: DataFrame, *extra: str) -> DataFrame:
    """Every material (with ``extra`` material columns) paired with every panel month.

    The month range is a scalar subquery over the ledger, and each material
    row expands into its months in place: no join, no shuffle of materials.
    """
    return materials.select("material_id", *extra,
                            F.explode(month_sequence(movements)).alias("period_month"))


def running_inventory(materials: DataFrame, movements: DataFrame,
                      monthly: DataFrame | None = None) -> DataFrame:
    """Month-end ledger balance and value per material over the dense grid.

    balance = max(0, running sum of received - issued up to the month): the
    floor applies to the running sum, so nets -5, +3, +4 give 0, 0, 2.
    value = balance x current unit cost, rounded to 2 places. The output
    keeps the month's demand (issued quantity) for the panel.
    """
    if monthly is None:
        # Read twice (the month range and the join), so computed once.
        monthly = materialize(monthly_movements(movements))
    grid = month_grid(materials, monthly, "unit_cost")
    cells = grid.join(monthly, ["material_id", "period_month"], "left")
    w = (Window.partitionBy("material_id").orderBy("period_month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    issued = F.coalesce(F.col("issued"), _zero_qty())
    net = F.coalesce(F.col("received"), _zero_qty()) - issued
    balance = F.greatest(F.sum(net).over(w), F.lit(0)).cast("decimal(12,2)")
    return (cells
            .select("material_id", "period_month", "unit_cost",
                    issued.cast("decimal(12,2)").alias("demand_qty"),
                    balance.alias("inventory_balance"))
            .withColumn("inventory_value",
                        F.round(F.col("inventory_balance") * F.col("unit_cost"), 2)
                        .cast("decimal(14,2)")))


def monthly_transaction_volume(transactions: DataFrame) -> DataFrame:
    """Number of sale rows per calendar month that has any."""
    return (transactions.groupBy(_month("txn_date").alias("period_month"))
            .agg(F.count(F.lit(1)).alias("transaction_volume")))


def active_projects_by_month(projects: DataFrame, months: DataFrame) -> DataFrame:
    """Projects running in each month of ``months``: started by its last day and
    not ended before its first day; status is ignored.

    Instead of a range join, each project adds +1 at its start month and -1
    after its end month, and a running sum over the (calendar-sized) table of
    monthly deltas gives the count per month. A project whose end month is
    before its start month contributes nothing.
    """
    start = _month("start_date")
    end = _month("end_date")
    live = projects.where(F.col("end_date").isNull() | (end >= start))
    deltas = (live.select(start.alias("m"), F.lit(1).alias("d"))
              .unionByName(live.where(F.col("end_date").isNotNull())
                           .select(F.add_months(end, 1).alias("m"), F.lit(-1).alias("d"))))
    points = (deltas.unionByName(months.select(F.col("period_month").alias("m"), F.lit(0).alias("d")))
              .groupBy("m").agg(F.sum("d").alias("d")))
    # An unpartitioned window, on purpose: the table has one row per month.
    w = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = points.select(F.col("m").alias("period_month"),
                           F.sum("d").over(w).cast("long").alias("active_projects"))
    return months.join(F.broadcast(counts), "period_month", "left").select(
        "period_month", F.coalesce("active_projects", F.lit(0).cast("long")).alias("active_projects"))


def monthly_demand(materials: DataFrame, movements: DataFrame, transactions: DataFrame,
                   projects: DataFrame, monthly: DataFrame | None = None) -> DataFrame:
    """The dense panel: demand, sales volume, balance, value and active projects.

    ``movements`` must hold one row per movement_id. Movements of materials
    missing from ``materials`` are ignored (the grid comes from materials).
    With ``monthly`` totals at hand, the ledger isn't read.
    """
    if monthly is None:
        monthly = materialize(monthly_movements(movements))
    inv = running_inventory(materials, movements, monthly)
    r = month_range(monthly)
    months = movements.sparkSession.range(1).select(
        F.explode(F.sequence(r.getField("lo"), r.getField("hi"), _one_month())).alias("period_month"))
    volume = monthly_transaction_volume(transactions)
    active = active_projects_by_month(projects, months)
    return (inv.join(F.broadcast(volume), "period_month", "left")
            .join(F.broadcast(active), "period_month", "left")
            .select("material_id", "period_month", "demand_qty",
                    F.coalesce("transaction_volume", F.lit(0).cast("long")).alias("transaction_volume"),
                    "inventory_balance", "inventory_value",
                    F.coalesce("active_projects", F.lit(0).cast("long")).alias("active_projects")))


def require_rows(df: DataFrame, what: str) -> None:
    """Raise ``ValueError`` when ``df`` has no rows (one-row probe, not a count)."""
    if df.isEmpty():
        raise ValueError(f"No {what} found.")


def monthly_dataset(panel: DataFrame, materials: DataFrame) -> DataFrame:
    """Panel rows with the material's name, unit and unit cost (inner join)."""
    return (panel.join(materials.select("material_id", "material_name", "unit", "unit_cost"),
                       "material_id", "inner")
            .select("material_id", "material_name", "unit", "unit_cost", "period_month",
                    "demand_qty", "transaction_volume", "inventory_balance", "inventory_value",
                    "active_projects"))


def upsert_panel(store: DataFrame | None, panel: DataFrame) -> DataFrame:
    """The stored panel after replacing the five measures on (material_id, period_month).

    Stored rows of other keys stay, and stored keys keep their surrogate id;
    new keys get ids above the stored maximum (see ``sequence_ids``). Running
    it twice with the same panel gives the same store.
    """
    from ..sources.stores import upsert
    return upsert(store, panel, ["material_id", "period_month"], "id")


# DuckDB statements stating the same results over the raw tables.
MONTHLY_MOVEMENTS_SQL = """
with mv as (select distinct * from stock_movements)
select material_id, cast(date_trunc('month', movement_date) as date) as period_month,
       cast(sum(case when movement_type = 'ISSUANCE' then quantity else 0 end) as decimal(22,2)) as issued,
       cast(sum(case when movement_type = 'RECEIPT' then quantity else 0 end) as decimal(22,2)) as received
from mv group by 1, 2
"""

MONTH_GRID_SQL = """
with b as (select cast(date_trunc('month', min(movement_date)) as date) lo,
                  cast(date_trunc('month', max(movement_date)) as date) hi from stock_movements),
months as (select cast(g as date) as period_month
           from b, generate_series(cast(b.lo as timestamp), cast(b.hi as timestamp), interval 1 month) t(g))
select m.material_id, months.period_month from materials m, months
"""

MONTHLY_TRANSACTION_VOLUME_SQL = """
select cast(date_trunc('month', txn_date) as date) as period_month,
       cast(count(*) as bigint) as transaction_volume
from transactions group by 1
"""

ACTIVE_PROJECTS_BY_MONTH_SQL = """
with b as (select cast(date_trunc('month', min(movement_date)) as date) lo,
                  cast(date_trunc('month', max(movement_date)) as date) hi from stock_movements),
months as (select cast(g as date) as period_month
           from b, generate_series(cast(b.lo as timestamp), cast(b.hi as timestamp), interval 1 month) t(g))
select months.period_month,
       cast(count(p.project_id) as bigint) as active_projects
from months left join projects p
  on p.start_date <= last_day(months.period_month)
 and (p.end_date is null or p.end_date >= months.period_month)
group by 1
"""

RUNNING_INVENTORY_SQL = """
with mv as (select distinct * from stock_movements),
b as (select cast(date_trunc('month', min(movement_date)) as date) lo,
             cast(date_trunc('month', max(movement_date)) as date) hi from mv),
months as (select cast(g as date) as period_month
           from b, generate_series(cast(b.lo as timestamp), cast(b.hi as timestamp), interval 1 month) t(g)),
agg as (select material_id, cast(date_trunc('month', movement_date) as date) as period_month,
               sum(case when movement_type = 'RECEIPT' then quantity else 0 end)
             - sum(case when movement_type = 'ISSUANCE' then quantity else 0 end) as net
        from mv group by 1, 2),
cells as (select m.material_id, m.unit_cost, months.period_month, coalesce(a.net, 0) as net
          from materials m cross join months
          left join agg a on a.material_id = m.material_id and a.period_month = months.period_month),
run as (select *, greatest(sum(net) over (partition by material_id order by period_month
                                          rows between unbounded preceding and current row), 0) as bal
        from cells)
select material_id, period_month, cast(bal as decimal(12,2)) as inventory_balance,
       cast(round(cast(bal as decimal(12,2)) * unit_cost, 2) as decimal(14,2)) as inventory_value
from run
"""

MONTHLY_DEMAND_SQL = """
with mv as (select distinct * from stock_movements),
b as (select cast(date_trunc('month', min(movement_date)) as date) lo,
             cast(date_trunc('month', max(movement_date)) as date) hi from mv),
months as (select cast(g as date) as period_month
           from b, generate_series(cast(b.lo as timestamp), cast(b.hi as timestamp), interval 1 month) t(g)),
agg as (select material_id, cast(date_trunc('month', movement_date) as date) as period_month,
               sum(case when movement_type = 'ISSUANCE' then quantity else 0 end) as issued,
               sum(case when movement_type = 'RECEIPT' then quantity else 0 end)
             - sum(case when movement_type = 'ISSUANCE' then quantity else 0 end) as net
        from mv group by 1, 2),
cells as (select m.material_id, m.unit_cost, months.period_month,
                 coalesce(a.issued, 0) as issued, coalesce(a.net, 0) as net
          from materials m cross join months
          left join agg a on a.material_id = m.material_id and a.period_month = months.period_month),
run as (select *, greatest(sum(net) over (partition by material_id order by period_month
                                          rows between unbounded preceding and current row), 0) as bal
        from cells),
vol as (select cast(date_trunc('month', txn_date) as date) as period_month, count(*) as n
        from transactions group by 1),
act as (select months.period_month, count(p.project_id) as n
        from months left join projects p
          on p.start_date <= last_day(months.period_month)
         and (p.end_date is null or p.end_date >= months.period_month)
        group by 1)
select run.material_id, run.period_month,
       cast(run.issued as decimal(12,2)) as demand_qty,
       cast(coalesce(vol.n, 0) as bigint) as transaction_volume,
       cast(run.bal as decimal(12,2)) as inventory_balance,
       cast(round(cast(run.bal as decimal(12,2)) * run.unit_cost, 2) as decimal(14,2)) as inventory_value,
       cast(coalesce(act.n, 0) as bigint) as active_projects
from run left join vol on vol.period_month = run.period_month
left join act on act.period_month = run.period_month
"""
