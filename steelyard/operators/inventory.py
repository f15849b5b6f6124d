"""Inventory page, catalogue, stock attention, valuation and ledger reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import EM_DASH, or_default, stock_status as status_of
from ..sources import requests as R
from .common import date_text, with_position


def stock_status(materials: DataFrame) -> DataFrame:
    """Stock status label of every material from its recorded stock and reorder level."""
    return materials.select("material_id", "current_stock", "reorder_level",
                            status_of("current_stock", "reorder_level").alias("status"))


def inventory_list(materials: DataFrame) -> DataFrame:
    """Inventory page rows with display defaults, positioned by name then id."""
    rows = materials.select(
        "material_id", "material_code", "material_name",
        or_default("category", "Uncategorized").alias("category"),
        F.coalesce("supplier", F.lit("")).alias("supplier"),
        F.col("current_stock").alias("quantity"), "unit",
        F.col("reorder_level").alias("reorder"), F.col("unit_cost").alias("price"),
        F.coalesce("location", F.lit("")).alias("location"),
        date_text("added_date").alias("added"),
        status_of("current_stock", "reorder_level").alias("status"))
    out = with_position(rows, "material_name", "material_id")
    return out.select("position", "material_code", "material_name", "category", "supplier",
                      "quantity", "unit", "reorder", "price", "location", "added", "status")


def material_catalog(materials: DataFrame) -> DataFrame:
    """Material master list for forecasting, positioned by name then id."""
    out = with_position(materials.select("material_id", "material_code", "material_name", "unit",
                                         "unit_cost", "current_stock", "reorder_level"),
                        "material_name", "material_id")
    return out.select("position", "material_id", "material_code", "material_name", "unit",
                      "unit_cost", "current_stock", "reorder_level")


def stock_attention(materials: DataFrame) -> DataFrame:
    """Low-stock and out-of-stock materials; out-of-stock shows quantity 0."""
    s = status_of("current_stock", "reorder_level")
    return (materials.withColumn("status", s)
            .where(F.col("status").isin("Low Stock", "Out of Stock"))
            .select("material_code", "material_name",
                    or_default("location", EM_DASH).alias("location"), "reorder_level",
                    F.when(F.col("status") == "Out of Stock", F.lit(0).cast("decimal(12,2)"))
                    .otherwise(F.col("current_stock")).alias("quantity"),
                    "status"))


def inventory_status_counts(materials: DataFrame) -> DataFrame:
    """Number of materials in total and per stock status."""
    s = status_of("current_stock", "reorder_level")
    return materials.agg(F.count(F.lit(1)).alias("total"),
                         F.count_if(s == "In Stock").alias("in_stock"),
                         F.count_if(s == "Low Stock").alias("low_stock"),
                         F.count_if(s == "Out of Stock").alias("out_of_stock"))


SEARCH_COLUMNS = ["material_code", "material_name", "category", "supplier", "location", "unit",
                  "status"]


def text_search(listing: DataFrame, q: str) -> DataFrame:
    """Inventory rows whose displayed text contains ``q`` (trimmed, case-insensitive, literal)."""
    needle = R.strip(F.lit(q or ""))
    hay = F.lower(F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in SEARCH_COLUMNS]))
    match = (needle == "") | F.contains(hay, F.lower(needle))
    return listing.where(match).select("position", "material_code", "material_name")


def column_filter(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose lower-cased ``column`` contains lower-cased ``value``; '' keeps all."""
    if not value:
        return df
    return df.where(F.coalesce(F.contains(F.lower(F.col(column)), F.lit(value.lower())), F.lit(False)))


def paginate(listing: DataFrame, page: int, size: int = 8) -> DataFrame:
    """One page of a positioned listing and the page count max(1, ceil(n / size))."""
    n = listing.select(F.count(F.lit(1))).scalar()
    pages = F.greatest(F.lit(1), F.ceil(n / F.lit(size))).cast("long")
    lo, hi = (page - 1) * size + 1, page * size
    return (listing.where(F.col("position").between(lo, hi))
            .select("position", "material_code", pages.alias("pages")))


def inventory_by_category(materials: DataFrame) -> DataFrame:
    """Recorded stock value and share per category, plus a total row (category null).

    One aggregation with ROLLUP gives both the categories and the total.
    """
    v = (F.col("current_stock") * F.col("unit_cost"))
    agg = (materials.select(or_default("category", "Uncategorized").alias("category"), v.alias("v"))
           .rollup("category").agg(F.count(F.lit(1)).alias("materials"),
                                   F.sum("v").cast("decimal(38,4)").alias("value"),
                                   F.grouping("category").alias("_g")))
    total = materials.select(F.sum(v).cast("double")).scalar()
    share = F.when(total != 0, F.col("value").cast("double") / total * 100)
    return agg.select("category", "materials", "value", share.alias("share_pct"))


def stock_reconciliation(materials: DataFrame, movements: DataFrame) -> DataFrame:
    """Recorded stock beside the ledger balance, the drift, and the floored panel balance.

    The panel's final month-end balance is the floored running sum over all
    months, i.e. max(0, ledger balance), so it needs no grid.
    """
    signed = F.when(F.col("movement_type") == "RECEIPT", F.col("quantity")).when(
        F.col("movement_type") == "ISSUANCE", -F.col("quantity")).otherwise(F.lit(0).cast("decimal(12,2)"))
    ledger = movements.groupBy("material_id").agg(F.sum(signed).alias("ledger_balance"))
    j = materials.select("material_id", "current_stock").join(ledger, "material_id", "left")
    bal = F.coalesce(F.col("ledger_balance"), F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)")
    return j.select("material_id", F.col("current_stock").alias("recorded"),
                    bal.alias("ledger_balance"),
                    (F.col("current_stock") - bal).cast("decimal(23,2)").alias("drift"),
                    F.greatest(bal, F.lit(0)).cast("decimal(12,2)").alias("floored_balance"))


def project_material_usage(movements: DataFrame, projects: DataFrame, materials: DataFrame) -> DataFrame:
    """Material issued to each project: quantity, count, value at current cost, first and last date."""
    agg = (movements.where((F.col("movement_type") == "ISSUANCE") & F.col("project_id").isNotNull())
           .groupBy("project_id", "material_id")
           .agg(F.sum("quantity").alias("issued"), F.count(F.lit(1)).alias("issues"),
                F.min("movement_date").alias("first_issue"), F.max("movement_date").alias("last_issue")))
    j = (agg.join(projects.select("project_id", "project_code"), "project_id", "left")
         .join(materials.select("material_id", "unit_cost"), "material_id", "left"))
    return j.select("project_id", "project_code", "material_id", "issued", "issues",
                    (F.col("issued") * F.col("unit_cost")).cast("decimal(38,4)").alias("value"),
                    "first_issue", "last_issue")


STOCK_STATUS_SQL = """
select material_id, current_stock, reorder_level,
       case when current_stock <= 0 then 'Out of Stock'
            when current_stock <= reorder_level then 'Low Stock' else 'In Stock' end as status
from materials
"""

INVENTORY_LIST_SQL = """
select row_number() over (order by material_name, material_id) as position,
       material_code, material_name,
       coalesce(nullif(category, ''), 'Uncategorized') as category,
       coalesce(supplier, '') as supplier, current_stock as quantity, unit,
       reorder_level as reorder, unit_cost as price, coalesce(location, '') as location,
       coalesce(strftime(added_date, '%Y-%m-%d'), '') as added,
       case when current_stock <= 0 then 'Out of Stock'
            when current_stock <= reorder_level then 'Low Stock' else 'In Stock' end as status
from materials
"""

MATERIAL_CATALOG_SQL = """
select row_number() over (order by material_name, material_id) as position,
       material_id, material_code, material_name, unit, unit_cost, current_stock, reorder_level
from materials
"""

STOCK_ATTENTION_SQL = """
select material_code, material_name, coalesce(nullif(location, ''), '—') as location, reorder_level,
       case when current_stock <= 0 then cast(0 as decimal(12,2)) else current_stock end as quantity,
       case when current_stock <= 0 then 'Out of Stock' else 'Low Stock' end as status
from materials where current_stock <= reorder_level or current_stock <= 0
"""

INVENTORY_STATUS_COUNTS_SQL = """
select count(*) as total,
       count(*) filter (where current_stock > 0 and current_stock > reorder_level) as in_stock,
       count(*) filter (where current_stock > 0 and current_stock <= reorder_level) as low_stock,
       count(*) filter (where current_stock <= 0) as out_of_stock
from materials
"""

INVENTORY_BY_CATEGORY_SQL = """
with m as (select coalesce(nullif(category, ''), 'Uncategorized') as category,
                  current_stock * unit_cost as v from materials),
t as (select sum(v) as total from m),
g as (select category, count(*) as materials, sum(v) as value from m group by category
      union all select null, count(*), sum(v) from m)
select g.category, cast(g.materials as bigint) as materials, cast(g.value as decimal(38,4)) as value,
       case when t.total <> 0 then cast(g.value as double) / cast(t.total as double) * 100 end as share_pct
from g, t
"""

STOCK_RECONCILIATION_SQL = """
with mv as (select distinct * from stock_movements),
l as (select material_id,
             sum(case when movement_type = 'RECEIPT' then quantity
                      when movement_type = 'ISSUANCE' then -quantity else 0 end) as bal
      from mv group by 1)
select m.material_id, m.current_stock as recorded,
       cast(coalesce(l.bal, 0) as decimal(22,2)) as ledger_balance,
       cast(m.current_stock - coalesce(l.bal, 0) as decimal(23,2)) as drift,
       cast(greatest(coalesce(l.bal, 0), 0) as decimal(12,2)) as floored_balance
from materials m left join l using (material_id)
"""

PROJECT_MATERIAL_USAGE_SQL = """
with mv as (select distinct * from stock_movements),
a as (select project_id, material_id, sum(quantity) as issued, count(*) as issues,
             min(movement_date) as first_issue, max(movement_date) as last_issue
      from mv where movement_type = 'ISSUANCE' and project_id is not null group by 1, 2)
select a.project_id, p.project_code, a.material_id, cast(a.issued as decimal(22,2)) as issued,
       cast(a.issues as bigint) as issues, cast(a.issued * m.unit_cost as decimal(38,4)) as value,
       a.first_issue, a.last_issue
from a left join projects p using (project_id) left join materials m using (material_id)
"""

TEXT_SEARCH_SQL = f"""
with l as ({INVENTORY_LIST_SQL})
select position, material_code, material_name from l
where contains(lower(concat_ws(' ', material_code, material_name, category, supplier,
                               location, unit, status)), lower(trim('  Angle BAR ')))
"""

PAGINATE_SQL = f"""
with l as ({INVENTORY_LIST_SQL})
select position, material_code,
       cast(greatest(1, ceil((select count(*) from materials) / 8.0)) as bigint) as pages
from l where position between 17 and 24
"""
