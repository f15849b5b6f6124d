"""Histories read from the stock ledger: rows with running balances, periods of equal status, and cost against budget.

A busy material or project can hold a large share of the ledger. So rows are
first summed by day (or by small blocks of a day), running totals are taken over
these sums, and only a block's own rows are then put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import stock_status

# Movements of one material and day are ordered in blocks of 2**20 consecutive
# ids, so no task has to order more rows of one material than that. Smaller
# blocks would leave a busy material with about as many blocks as rows.
_BLOCK_BITS = 20


def _signed() -> Column:
    """Quantity with the sign of its effect on stock; types other than receipts and issues have none."""
    kind = F.col("movement_type")
    return (F.when(kind == "RECEIPT", F.col("quantity")).when(kind == "ISSUANCE", -F.col("quantity"))
            .otherwise(F.lit(0)).cast("decimal(12,2)"))


def _issued() -> Column:
    return F.when(F.col("movement_type") == "ISSUANCE", F.col("quantity")).otherwise(F.lit(0).cast("decimal(12,2)"))


def material_history(materials: DataFrame, movements: DataFrame) -> DataFrame:
    """The ledger rows behind each material and month, with their position and the balance after them.

    ``movements`` may hold repeated rows; rows equal in movement_id are copies.
    Rows are ordered by date and id. The balance runs on over the months and
    is not floored, so a month's last balance floored at 0 is the panel's balance.

    Copies lie in the same block, next to each other, so the order that the
    running totals need removes them too. Materials are looked up by block
    totals, which are few for a busy material. Ledger rows shuffle as few bytes
    but are far larger when sorted, so they are dealt over all shuffle partitions
    rather than over as few as their bytes suggest.
    """
    tasks = int(movements.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block = ["material_id", "movement_date", "_block"]
    month = F.trunc("movement_date", "MM").alias("period_month")
    by_id = Window.partitionBy(*block).orderBy("movement_id")
    so_far = by_id.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (movements.select("*", F.shiftright("movement_id", _BLOCK_BITS).alias("_block"), _signed().alias("_net"))
            .repartition(tasks, *block).withColumn("_previous", F.lag("movement_id").over(by_id))
            .where(F.col("_previous").isNull() | (F.col("_previous") != F.col("movement_id")))
            .select("*", F.sum("_net").over(so_far).alias("_own"), F.count(F.lit(1)).over(so_far).alias("_nth")))
    totals = (rows.withColumn("_last", F.lead("movement_id").over(by_id).isNull()).where("_last")
              .select(*block, month, "_own", "_nth").repartition(tasks, "material_id")
              .join(materials.select("material_id").distinct(), "material_id"))
    before = lambda keys, order: Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    in_all = before(["material_id"], ["period_month", "movement_date", "_block"])
    in_month = before(["material_id", "period_month"], ["movement_date", "_block"])
    offsets = totals.select(
        *block,
        F.coalesce(F.sum("_own").over(in_all), F.lit(0)).alias("_balance"),
        F.coalesce(F.sum("_nth").over(in_month), F.lit(0)).alias("_position"))
    return rows.join(offsets, block).select(
        "material_id", month, (F.col("_position") + F.col("_nth")).cast("long").alias("position"),
        "movement_id", "movement_date", "movement_type", "quantity", "project_id", "remarks",
        (F.col("_balance") + F.col("_own")).cast("decimal(22,2)").alias("balance"))


def stock_status_history(materials: DataFrame, movements: DataFrame) -> DataFrame:
    """Periods in which a material's daily ledger balance had one status.

    A material is followed from its first movement to the last day of the
    whole ledger. Only days with movements can change a status, so quiet days
    need no rows: a period ends the day before the next one starts.
    """
    last_day = movements.select(F.max("movement_date")).scalar()
    daily = movements.groupBy("material_id", "movement_date").agg(F.sum(_signed()).alias("net"), F.sum(_issued()).alias("issued"))
    by_day = Window.partitionBy("material_id").orderBy("movement_date")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = (daily.join(materials.select("material_id", "reorder_level"), "material_id")
            .withColumn("balance", F.sum("net").over(so_far))
            .withColumn("status", stock_status("balance", "reorder_level")))
    starts = days.withColumn("starts", F.coalesce(F.lag("status").over(by_day) != F.col("status"), F.lit(True)))
    periods = (starts.withColumn("period", F.count_if("starts").over(so_far))
               .groupBy("material_id", "period").agg(F.min("movement_date").alias("start_date"), F.min("status").alias("status"),
                                                     F.sum("issued").alias("issued")))
    following = F.lead("start_date").over(Window.partitionBy("material_id").orderBy("start_date"))
    return (periods.withColumn("end_date", F.coalesce(F.date_sub(following, 1), last_day))
            .select("material_id", "start_date", "end_date", "status",
                    (F.datediff("end_date", "start_date") + 1).cast("long").alias("days"),
                    F.col("issued").cast("decimal(22,2)").alias("issued")))


def project_costing(projects: DataFrame, movements: DataFrame, materials: DataFrame, transactions: DataFrame) -> DataFrame:
    """Budget, material cost and sales of every project, and the first day at whose end the cost exceeded the budget.

    Issues cost their quantity times the material's current unit cost, 0 for
    a material not in the catalogue. Unit costs may be negative, so the cost
    may fall below the budget again; the first day over it still counts.
    """
    issued = (movements.where((F.col("movement_type") == "ISSUANCE") & F.col("project_id").isNotNull())
              .groupBy("project_id", "movement_date", "material_id").agg(F.sum("quantity").alias("quantity")))
    cost = F.col("quantity") * F.coalesce("unit_cost", F.lit(0).cast("decimal(12,2)"))
    daily = (issued.join(materials.select("material_id", "unit_cost"), "material_id", "left")
             .groupBy("project_id", "movement_date").agg(F.sum(cost).cast("decimal(38,4)").alias("cost")))
    budgets = projects.select("project_id", F.coalesce("budget", F.lit(0)).cast("decimal(14,2)").alias("budget"))
    so_far = Window.partitionBy("project_id").orderBy("movement_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    costs = (daily.join(budgets, "project_id").withColumn("so_far", F.sum("cost").over(so_far))
             .groupBy("project_id").agg(F.sum("cost").alias("cost"),
                                        F.min(F.when(F.col("so_far") > F.col("budget"), F.col("movement_date"))).alias("overrun_date")))
    sales = transactions.groupBy("project_id").agg(F.sum("amount").alias("sales"))
    none = F.lit(0)
    return (budgets.join(costs, "project_id", "left").join(sales, "project_id", "left")
            .withColumn("material_cost", F.coalesce("cost", none).cast("decimal(38,4)"))
            .select("project_id", "budget", "material_cost", F.coalesce("sales", none).cast("decimal(24,2)").alias("sales"),
                    (F.col("budget") - F.col("material_cost")).cast("decimal(38,4)").alias("remaining"), "overrun_date"))


def sales_stock_check(transactions: DataFrame, movements: DataFrame, materials: DataFrame) -> DataFrame:
    """Sales beside the issues that drew their stock, and both kinds left without a partner.

    A sale of catalogued material and an issue posted for a sale belong
    together if material, day and quantity agree. Among equal ones, they pair
    up in the order of their ids. Movements may hold repeated rows; they are
    removed among the issues for sales only.
    """
    names = materials.groupBy("material_name").agg(F.min("material_id").alias("material_id"))
    value = ["material_id", "day", "quantity"]
    nth = lambda key: F.row_number().over(Window.partitionBy(*value).orderBy(key)).alias("nth")
    sales = (transactions.where(F.col("quantity") > 0).join(names, "material_name")
             .select("transaction_id", "material_id", F.col("txn_date").alias("day"), "quantity").select("*", nth("transaction_id")))
    issues = (movements.where((F.col("movement_type") == "ISSUANCE") & (F.col("remarks") == "Sold via transaction"))
              .select("movement_id", "material_id", F.col("movement_date").alias("day"), "quantity")
              .dropDuplicates(["movement_id"]).select("*", nth("movement_id")))
    return sales.join(issues, [*value, "nth"], "full").select("transaction_id", "movement_id", *value)


# DuckDB statements stating the same results over the raw tables.
_LEDGER = """
with ledger as (select distinct on (movement_id) *, case movement_type when 'RECEIPT' then quantity when 'ISSUANCE' then -quantity else 0 end as net
                from stock_movements)"""

MATERIAL_HISTORY_SQL = _LEDGER + """
select material_id, cast(date_trunc('month', movement_date) as date) as period_month,
       row_number() over (partition by material_id, date_trunc('month', movement_date) order by movement_date, movement_id) as position,
       movement_id, movement_date, movement_type, quantity, project_id, remarks,
       sum(net) over (partition by material_id order by movement_date, movement_id) as balance
from ledger where material_id in (select material_id from materials)
"""

STOCK_STATUS_HISTORY_SQL = _LEDGER + """,
span as (select material_id, min(movement_date) as lo, (select max(movement_date) from ledger) as hi
         from ledger where material_id in (select material_id from materials) group by 1),
days as (select material_id, cast(unnest(generate_series(lo, hi, interval 1 day)) as date) as day from span),
sums as (select material_id, movement_date as day, sum(net) as net, sum(case when movement_type = 'ISSUANCE' then quantity else 0 end) as issued
         from ledger group by 1, 2),
balances as (select d.material_id, d.day, coalesce(issued, 0) as issued,
                    sum(coalesce(net, 0)) over (partition by d.material_id order by d.day) as balance
             from days d left join sums using (material_id, day)),
status as (select b.*, case when balance <= 0 then 'Out of Stock' when balance <= reorder_level then 'Low Stock' else 'In Stock' end as status
           from balances b join materials using (material_id)),
runs as (select *, row_number() over (partition by material_id order by day)
                   - row_number() over (partition by material_id, status order by day) as run from status)
select material_id, min(day) as start_date, max(day) as end_date, status, count(*) as days, sum(issued) as issued
from runs group by material_id, status, run
"""

PROJECT_COSTING_SQL = _LEDGER + """,
costs as (select l.project_id, l.movement_date, sum(l.quantity * coalesce(m.unit_cost, 0)) as cost
          from ledger l left join materials m using (material_id) where movement_type = 'ISSUANCE' group by 1, 2),
running as (select *, sum(cost) over (partition by project_id order by movement_date) as so_far from costs),
per as (select r.project_id, sum(cost) as cost, min(movement_date) filter (where so_far > coalesce(p.budget, 0)) as overrun_date
        from running r join projects p using (project_id) group by 1),
sold as (select project_id, sum(amount) as sales from transactions group by 1)
select p.project_id, coalesce(p.budget, 0) as budget, coalesce(cost, 0) as material_cost, coalesce(sales, 0) as sales,
       coalesce(p.budget, 0) - coalesce(cost, 0) as remaining, overrun_date
from projects p left join per using (project_id) left join sold using (project_id)
"""

SALES_STOCK_CHECK_SQL = _LEDGER + """,
names as (select material_name, min(material_id) as material_id from materials group by 1),
sales as (select transaction_id, material_id, txn_date as day, quantity,
                 row_number() over (partition by material_id, txn_date, quantity order by transaction_id) as nth
          from transactions join names using (material_name) where quantity > 0),
issues as (select movement_id, material_id, movement_date as day, quantity,
                  row_number() over (partition by material_id, movement_date, quantity order by movement_id) as nth
           from ledger where movement_type = 'ISSUANCE' and remarks = 'Sold via transaction')
select transaction_id, movement_id, material_id, day, quantity from sales full join issues using (material_id, day, quantity, nth)
"""
