"""Customers entered more than once under one name: one master for each name, and links moved to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def name_key(name: Column | str) -> Column:
    """A name without surrounding white space, with inner runs of it as one space, in lower case; null if nothing is left.

    All white space of Unicode counts. Accents and punctuation tell names apart.
    """
    key = F.lower(F.trim(F.regexp_replace(name, r"(?U)\s+", " ")))
    return F.when(key != "", key)


def name_masters(customers: DataFrame) -> DataFrame:
    """``key`` and ``master_id``: the lowest customer_id under each name."""
    return (customers.select(name_key("name").alias("key"), "customer_id").where("key is not null")
            .groupBy("key").agg(F.min("customer_id").alias("master_id")))


def customer_masters(customers: DataFrame) -> DataFrame:
    """``customer_id`` and its ``master_id``; a customer without a usable name is its own."""
    keyed = customers.select("customer_id", name_key("name").alias("key"))
    return keyed.join(name_masters(customers), "key", "left").select("customer_id", F.coalesce("master_id", "customer_id").alias("master_id"))


def relinked(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Projects or sales with ``customer_id`` moved to the master.

    A row without a known customer_id goes by its stored customer_name; if no
    customer has this name, the row stays as it is.
    """
    by_id = customer_masters(customers).select(F.col("customer_id").alias("_known"), F.col("master_id").alias("_by_id"))
    by_name = name_masters(customers).select(F.col("key").alias("_key"), F.col("master_id").alias("_by_name"))
    found = rows.join(by_id, rows["customer_id"] == by_id["_known"], "left")
    found = found.join(by_name, F.col("_known").isNull() & (name_key("customer_name") == F.col("_key")), "left")
    target = F.coalesce("_by_id", "_by_name", "customer_id").alias("customer_id")
    return found.select(*[target if c == "customer_id" else F.col(c) for c in rows.columns])


def customer_consolidation(customers: DataFrame, projects: DataFrame, transactions: DataFrame) -> DataFrame:
    """Every customer with its master, and the projects and sales that a master has once all links are moved."""
    projects = relinked(projects.select("customer_id", "customer_name"), customers).groupBy("customer_id").agg(F.count(F.lit(1)).alias("projects"))
    sales = relinked(transactions.select("customer_id", "customer_name", "amount"), customers).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("sales"))
    none = F.lit(0)
    return (customer_masters(customers).join(projects, "customer_id", "left").join(sales, "customer_id", "left")
            .select("customer_id", "master_id", F.coalesce("projects", none).cast("long").alias("projects"),
                    F.coalesce("transactions", none).cast("long").alias("transactions"),
                    F.coalesce("sales", none).cast("decimal(24,2)").alias("sales")))


# DuckDB statement stating the same result over the raw tables.
CUSTOMER_CONSOLIDATION_SQL = r"""
with names as (
  select distinct name, nullif(lower(trim(regexp_replace(name, '[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))), '') as k
  from (select name from customers union all select customer_name from projects union all select customer_name from transactions)),
masters as (select k, min(customer_id) as master_id from customers join names using (name) where k is not null group by 1),
members as (select customer_id, coalesce(master_id, customer_id) as master_id
            from customers left join names using (name) left join masters using (k)),
links as (select 1 as project, 0 as sale, 0 as amount, customer_id, customer_name as name from projects
          union all select 0, 1, amount, customer_id, customer_name from transactions),
moved as (select l.*, case when c.customer_id is null then n.master_id else c.master_id end as goes_to
          from links l left join members c on l.customer_id = c.customer_id left join names using (name) left join masters n using (k)),
sums as (select goes_to as customer_id, sum(project) as projects, sum(sale) as transactions, sum(amount) as sales from moved group by 1)
select customer_id, master_id, coalesce(projects, 0) as projects, coalesce(transactions, 0) as transactions, coalesce(sales, 0) as sales
from members left join sums using (customer_id)
"""
