"""Request authorisation: field caps, sign-in and role permissions per logged request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import requests as R

# Modules each role may open, besides the dashboard and profile every role has.
ROLE_MODULES = {
    "System Administrator": ["inventory", "customers", "projects", "transactions",
                             "commissions", "forecasting", "reports", "settings"],
    "Inventory Personnel": ["inventory"],
    "Operations Personnel": ["projects", "transactions"],
    "Management/Owner": ["projects", "transactions", "commissions", "forecasting", "reports"],
}

# Path prefix -> module it belongs to; other paths need sign-in only.
PATH_MODULES = [
    ("/api/inventory", "inventory"), ("/api/customers", "customers"),
    ("/api/projects", "projects"), ("/api/transactions", "transactions"),
    ("/api/users", "settings"), ("/api/audit-logs", "settings"),
    ("/api/commissions", "commissions"), ("/api/reports", "reports"),
    ("/api/materials", "forecasting"), ("/api/aggregate", "forecasting"),
    ("/api/forecast", "forecasting"),
]

PUBLIC_PATHS = ["/api/login", "/api/logout"]


def grants(spark: SparkSession) -> DataFrame:
    """The (role, module) grant table."""
    rows = [(role, m) for role, mods in ROLE_MODULES.items() for m in mods]
    return spark.createDataFrame(rows, "role string, module string")


def module_of(path: Column) -> Column:
    out = None
    for prefix, module in PATH_MODULES:
        cond = F.startswith(path, F.lit(prefix))
        out = F.when(cond, F.lit(module)) if out is None else out.when(cond, F.lit(module))
    return out


def _decision(long_: Column) -> Column:
    return (F.when(long_, F.lit("too_long"))
            .when(F.col("path").isin(*PUBLIC_PATHS), F.lit("public"))
            .when(F.col("username").isNull(), F.lit("unauthenticated"))
            .when(F.col("module").isNotNull() & F.col("_granted").isNull(), F.lit("forbidden"))
            .otherwise(F.lit("allowed")))


def _user_grants(users: DataFrame) -> DataFrame:
    return (users.select("username", "role")
            .join(F.broadcast(grants(users.sparkSession)), "role", "inner")
            .select("username", "module", F.lit(True).alias("_granted")))


def with_decision(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Every request column plus ``module`` and ``decision``, computed row by row.

    Field caps use the row-wise test, and users join as a static table, so
    this works on a stream as well as on a table.
    """
    base = requests.withColumn("module", module_of(F.col("path")))
    j = base.join(_user_grants(users), ["username", "module"], "left")
    return j.withColumn("decision", _decision(R.has_oversized_field("body"))).drop("_granted")


def access_decisions(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Label each request: too_long, public, unauthenticated, forbidden or allowed (first match).

    The role comes from the users row with exactly the request's username;
    an unknown user has no modules. Account status and rate limits are not
    checked here. The grant table has a fixed size and is broadcast; the
    users table is joined by Spark's size-checked choice of strategy.
    """
    return with_decision(requests, users).select("request_id", "username", "module", "decision")


AUTHORISED = "_authorised"


def authorise(requests: DataFrame, users: DataFrame, paths: list[str]) -> DataFrame:
    """POST requests to ``paths`` that access_decisions allows, materialized once.

    The result carries a marker column, so the change jobs handed it skip
    their own access check; several jobs over one log then share one pass.
    """
    from ..session import materialize

    posted = materialize(R.posts(requests, *paths))
    ok = access_decisions(posted, users).where(F.col("decision") == "allowed").select("request_id")
    return materialize(posted.join(ok, "request_id", "left_semi").withColumn(AUTHORISED, F.lit(True)))


def allowed_requests(requests: DataFrame, users: DataFrame, *paths: str) -> DataFrame:
    """POST requests to ``paths`` that access_decisions allows, with the parsed body in ``_v``.

    ``requests`` may already be authorised (see ``authorise``).
    """
    if AUTHORISED in requests.columns:
        return R.parse_body(R.posts(requests, *paths).drop(AUTHORISED))
    posted = R.posts(requests, *paths)
    ok = access_decisions(posted, users).where(F.col("decision") == "allowed").select("request_id")
    return R.parse_body(posted.join(ok, "request_id", "left_semi"))


# Modules shown in the permission matrix, with their page titles.
MODULE_TITLES = [("dashboard", "Dashboard"), ("inventory", "Inventory"), ("customers", "Customers"),
                 ("projects", "Projects"), ("transactions", "Client Transactions"),
                 ("commissions", "Commissions"), ("forecasting", "Forecasting"), ("reports", "Reports"),
                 ("settings", "Settings")]
EVERY_ROLE = ["dashboard", "profile"]


def permission_matrix(users: DataFrame) -> DataFrame:
    """Module x role grants, with the number of active accounts that can open each module.

    One row per module (in page order); one boolean column per role; and
    ``active_users``: active accounts whose role grants the module.
    """
    spark = users.sparkSession
    rows = [(i, m, t, r, m in EVERY_ROLE or m in ROLE_MODULES[r])
            for i, (m, t) in enumerate(MODULE_TITLES, start=1) for r in ROLE_MODULES]
    g = spark.createDataFrame(rows, "position int, module string, title string, role string, granted boolean")
    counts = users.where("is_active").groupBy("role").agg(F.count(F.lit(1)).alias("_n"))
    j = g.join(F.broadcast(counts), "role", "left")
    return (j.groupBy("position", "module", "title")
            .pivot("role", list(ROLE_MODULES))
            .agg(F.first("granted"))
            .join(j.where("granted").groupBy("module").agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("active_users")), "module", "left")
            .select("position", "module", "title", *[F.col(f"`{r}`") for r in ROLE_MODULES],
                    F.coalesce("active_users", F.lit(0)).cast("long").alias("active_users")))
