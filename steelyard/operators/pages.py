"""Customer, project, sales and user listings with their page headers and invoice amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import EM_DASH, VAT_RATE, or_default, padded_code, relabel
from .common import date_text, with_position

DISPLAY_STATUS = {"Ongoing": "In Progress"}


def customer_activity(customers: DataFrame, projects: DataFrame, transactions: DataFrame) -> DataFrame:
    """Each customer with its project and transaction counts (0 when none), positioned by name.

    Both sides are aggregated per customer_id before the joins, so the
    joins see one row per customer.
    """
    pc = projects.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("projects"))
    tc = transactions.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("txns"))
    j = customers.join(pc, "customer_id", "left").join(tc, "customer_id", "left")
    e = lambda c: F.coalesce(F.col(c), F.lit(""))
    rows = j.select("customer_id", "customer_code", "name", e("contact_person").alias("contact"),
                    e("phone").alias("phone"), e("email").alias("email"), e("address").alias("addr"),
                    "status", F.coalesce("projects", F.lit(0)).cast("long").alias("projects"),
                    F.coalesce("txns", F.lit(0)).cast("long").alias("txns"))
    out = with_position(rows, "name", "customer_id")
    return out.select("position", "customer_code", "name", "contact", "phone", "email", "addr",
                      "status", "projects", "txns")


def customer_stats(activity: DataFrame) -> DataFrame:
    """Total, active (status exactly 'Active'), on hold (all others) and total projects."""
    active = F.count_if(F.coalesce(F.col("status") == "Active", F.lit(False)))
    return activity.agg(F.count(F.lit(1)).alias("total"), active.alias("active"),
                        (F.count(F.lit(1)) - active).alias("on_hold"),
                        F.coalesce(F.sum("projects"), F.lit(0)).cast("long").alias("projects"))


def project_list(projects: DataFrame, customers: DataFrame, employees: DataFrame) -> DataFrame:
    """Coded projects with customer code, staff name and display defaults, newest start first."""
    cust = customers.select("customer_id", F.col("customer_code").alias("cust_code"))
    emp = employees.select(F.col("employee_code").alias("staff"), F.col("name").alias("_staff_name"))
    j = (projects.where(F.col("project_code").isNotNull())
         .join(cust, "customer_id", "left").join(emp, "staff", "left"))
    staff = F.coalesce(F.col("staff"), F.lit(""))
    rows = j.select(
        "project_id", "start_date", "project_code", "project_name",
        F.coalesce("cust_code", F.lit("")).alias("cust_code"), staff.alias("staff"),
        F.coalesce(F.col("_staff_name"), staff).alias("staff_name"),
        F.coalesce("budget", F.lit(0).cast("decimal(14,2)")).cast("decimal(14,2)").alias("budget"),
        date_text("start_date").alias("start"), date_text("end_date").alias("due"),
        relabel("status", DISPLAY_STATUS).alias("status"),
        or_default("priority", "Medium").alias("priority"),
        F.coalesce("progress", F.lit(0)).cast("int").alias("progress"))
    out = with_position(rows, F.col("start_date").desc(), F.col("project_id").desc())
    return out.select("position", "project_code", "project_name", "cust_code", "staff", "staff_name",
                      "budget", "start", "due", "status", "priority", "progress")


def project_stats(listing: DataFrame) -> DataFrame:
    """Total, in progress, on hold (neither in progress nor exactly 'Completed') and budget."""
    s = F.col("status")
    in_prog = F.coalesce(s == "In Progress", F.lit(False))
    done = F.coalesce(s == "Completed", F.lit(False))
    return listing.agg(F.count(F.lit(1)).alias("total"), F.count_if(in_prog).alias("in_progress"),
                       F.count_if(~in_prog & ~done).alias("on_hold"),
                       F.coalesce(F.sum("budget"), F.lit(0)).cast("decimal(24,2)").alias("budget"))


def transaction_list(transactions: DataFrame, customers: DataFrame, projects: DataFrame) -> DataFrame:
    """Sales rows with invoice number, current customer, project code; newest first."""
    cust = customers.select("customer_id", F.col("customer_code").alias("cust_code"),
                            F.col("name").alias("_customer"))
    proj = projects.select("project_id", F.col("project_code").alias("_project"))
    j = transactions.join(cust, "customer_id", "left").join(proj, "project_id", "left")
    zero = F.lit(0).cast("decimal(12,2)")
    rows = j.select(
        "transaction_id", "txn_date", padded_code("TXN-", "transaction_id", 4).alias("invoice"),
        F.coalesce("cust_code", F.lit("")).alias("cust_code"),
        F.coalesce("_customer", F.lit(EM_DASH)).alias("customer"),
        F.coalesce("_project", F.lit(EM_DASH)).alias("project"),
        F.coalesce("material_name", F.lit(EM_DASH)).alias("material"),
        F.coalesce("quantity", zero).alias("qty"), F.coalesce("unit_price", zero).alias("price"),
        F.coalesce("payment_status", F.lit("Pending")).alias("pay"),
        F.coalesce("payment_method", F.lit("")).alias("method"))
    out = with_position(rows, F.col("txn_date").desc(), F.col("transaction_id").desc())
    return out.select("position", "invoice", "cust_code", "customer", "project", "material", "qty",
                      "price", "pay", "method", "txn_date")


def user_directory(users: DataFrame) -> DataFrame:
    """Account rows: display id, name, role, contact and Active / Suspended, by full name (nulls last)."""
    rows = users.select(
        "user_id", "full_name", padded_code("USR-", "user_id", 2).alias("id"), "username",
        F.coalesce("full_name", F.lit("")).alias("name"), "role",
        F.coalesce("email", F.lit("")).alias("email"), F.coalesce("department", F.lit("")).alias("dept"),
        F.when(F.col("is_active"), F.lit("Active")).otherwise(F.lit("Suspended")).alias("status"))
    out = with_position(rows, F.col("full_name").asc_nulls_last(), F.col("user_id").asc())
    return out.select("position", "id", "username", "name", "role", "email", "dept", "status")


def invoice_totals(transactions: DataFrame) -> DataFrame:
    """Subtotal = quantity x unit price (null as 0), 12% VAT, no discount, total; exact, then 2 places."""
    zero = F.lit(0).cast("decimal(12,2)")
    sub = F.coalesce("quantity", zero) * F.coalesce("unit_price", zero)
    vat = sub * F.lit(VAT_RATE).cast("decimal(3,2)")
    d = lambda c: F.round(c, 2).cast("decimal(26,2)")
    return transactions.select("transaction_id", d(sub).alias("subtotal"), d(vat).alias("vat"),
                               F.lit(0).cast("decimal(26,2)").alias("discount"), d(sub + vat).alias("total"))


CUSTOMER_ACTIVITY_SQL = """
with pc as (select customer_id, count(*) n from projects where customer_id is not null group by 1),
tc as (select customer_id, count(*) n from transactions where customer_id is not null group by 1)
select row_number() over (order by c.name, c.customer_id) as position, c.customer_code, c.name,
       coalesce(c.contact_person, '') as contact, coalesce(c.phone, '') as phone,
       coalesce(c.email, '') as email, coalesce(c.address, '') as addr, c.status,
       cast(coalesce(pc.n, 0) as bigint) as projects, cast(coalesce(tc.n, 0) as bigint) as txns
from customers c left join pc using (customer_id) left join tc using (customer_id)
"""

CUSTOMER_STATS_SQL = """
with pc as (select customer_id, count(*) n from projects where customer_id is not null group by 1)
select cast(count(*) as bigint) as total,
       cast(count(*) filter (where c.status = 'Active') as bigint) as active,
       cast(count(*) - count(*) filter (where c.status = 'Active') as bigint) as on_hold,
       cast(coalesce(sum(pc.n), 0) as bigint) as projects
from customers c left join pc using (customer_id)
"""

PROJECT_LIST_SQL = """
select row_number() over (order by p.start_date desc, p.project_id desc) as position,
       p.project_code, p.project_name, coalesce(c.customer_code, '') as cust_code,
       coalesce(p.staff, '') as staff, coalesce(e.name, p.staff, '') as staff_name,
       cast(coalesce(p.budget, 0) as decimal(14,2)) as budget,
       coalesce(strftime(p.start_date, '%Y-%m-%d'), '') as start,
       coalesce(strftime(p.end_date, '%Y-%m-%d'), '') as due,
       case when p.status = 'Ongoing' then 'In Progress' else p.status end as status,
       coalesce(nullif(p.priority, ''), 'Medium') as priority, cast(coalesce(p.progress, 0) as int) as progress
from projects p left join customers c on c.customer_id = p.customer_id
left join employees e on e.employee_code = p.staff
where p.project_code is not null
"""

PROJECT_STATS_SQL = """
with l as (select case when status = 'Ongoing' then 'In Progress' else status end as s, budget
           from projects where project_code is not null)
select cast(count(*) as bigint) as total,
       cast(count(*) filter (where s = 'In Progress') as bigint) as in_progress,
       cast(count(*) filter (where s is null or (s <> 'In Progress' and s <> 'Completed')) as bigint) as on_hold,
       cast(coalesce(sum(coalesce(budget, 0)), 0) as decimal(24,2)) as budget
from l
"""

TRANSACTION_LIST_SQL = """
select row_number() over (order by t.txn_date desc, t.transaction_id desc) as position,
       printf('TXN-%04d', t.transaction_id) as invoice,
       coalesce(c.customer_code, '') as cust_code, coalesce(c.name, '—') as customer,
       coalesce(p.project_code, '—') as project, coalesce(t.material_name, '—') as material,
       coalesce(t.quantity, 0) as qty, coalesce(t.unit_price, 0) as price,
       coalesce(t.payment_status, 'Pending') as pay, coalesce(t.payment_method, '') as method, t.txn_date
from transactions t left join customers c on c.customer_id = t.customer_id
left join projects p on p.project_id = t.project_id
"""

USER_DIRECTORY_SQL = """
select row_number() over (order by full_name asc nulls last, user_id) as position,
       printf('USR-%02d', user_id) as id,
       username, coalesce(full_name, '') as name, role, coalesce(email, '') as email,
       coalesce(department, '') as dept, case when is_active then 'Active' else 'Suspended' end as status
from users
"""

INVOICE_TOTALS_SQL = """
with s as (select transaction_id, coalesce(quantity, 0) * coalesce(unit_price, 0) as sub from transactions)
select transaction_id, cast(round(sub, 2) as decimal(26,2)) as subtotal,
       cast(round(sub * 0.12, 2) as decimal(26,2)) as vat, cast(0 as decimal(26,2)) as discount,
       cast(round(sub * 1.12, 2) as decimal(26,2)) as total
from s
"""

COLUMN_FILTER_SQL = f"""
with a as ({CUSTOMER_ACTIVITY_SQL})
select position, customer_code, status from a where contains(lower(status), lower('Active'))
"""
