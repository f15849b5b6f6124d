"""Material balances and stock status kept current as stock requests stream in.

Stock requests and catalogued sales are keyed by material. Each material's
state holds its balance and the requests that arrived but whose time the
watermark has not yet passed; once it has, they are applied in
(received_at, request_id) order with the no-negative-stock guard, so the
result does not depend on arrival order within the allowed lateness. A
request arriving after later ones were applied is marked 'late'. When the
input ends, the batch fold decides the requests still held from the last
emitted balances, and all requests of materials with late ones anew
(``drain``), so the final table is that of the batch form in any order.
``append_movements`` turns what the stream accepted into ledger rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from ..functions import stock_status
from ..operators import posting as PO
from ..operators.access import AUTHORISED, with_decision
from ..operators.posting import SALE, STOCK_IN, STOCK_OUT, guarded_balances
from ..session import ship_by_value
from ..sources import requests as R
from .common import LATENESS, run_available, stream_table

UNKNOWN_KEY = -1
# Hundredths issued by a request too large for the ledger: more than any stock.
BEYOND_STOCK = 10**18

EVENT_OUT = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("material_id", T.LongType()),
    T.StructField("outcome", T.StringType()), T.StructField("balance_cents", T.LongType()),
    T.StructField("is_stock", T.BooleanType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("moved_cents", T.LongType())])

STATE = T.StructType([
    T.StructField("balance", T.LongType()), T.StructField("last_ts", T.LongType()),
    T.StructField("last_id", T.LongType()), T.StructField("b_ts", T.ArrayType(T.LongType())),
    T.StructField("b_id", T.ArrayType(T.LongType())), T.StructField("b_kind", T.ArrayType(T.IntegerType())),
    T.StructField("b_cents", T.ArrayType(T.LongType())), T.StructField("b_pre", T.ArrayType(T.StringType())),
    T.StructField("b_stock", T.ArrayType(T.BooleanType()))])


def ledger_events(requests: DataFrame, users: DataFrame, materials: DataFrame) -> DataFrame:
    """Stock requests and stock-drawing sales as events keyed by material, by the rules of stock and sales posting.

    kind 1 receipt, 2 issue, 3 stock request rejected before the balance
    check (reports the balance), 9 stock request with no material.
    """
    decided = with_decision(R.posts(requests, STOCK_IN, STOCK_OUT, SALE), users).where(F.col("decision") == "allowed")
    allowed = decided.select(*requests.columns, F.lit(True).alias(AUTHORISED))
    stock = PO.stock_requests(allowed, users, materials).select(
        "request_id", "received_at", "material_id", "movement_type", "quantity", F.col("pre_outcome").alias("pre"), F.lit(True).alias("is_stock"))
    names = materials.groupBy("material_name").agg(F.min("material_id").alias("material_id"))
    sales = (PO.parsed_sales(PO.allowed_requests(allowed, users, SALE)).join(names, "material_name")
             .where(F.col("pre_outcome").isNull() & ~PO.unstorable())
             .select("request_id", "received_at", "material_id", F.lit("ISSUANCE").alias("movement_type"), "quantity",
                     F.lit(None).cast("string").alias("pre"), F.lit(False).alias("is_stock")))
    kind = (F.when(F.col("material_id").isNull(), 9).when(F.col("pre").isNotNull(), 3)
            .when(F.col("movement_type") == "RECEIPT", 1).otherwise(2))
    opening = materials.select("material_id", (F.col("current_stock") * 100).cast("long").alias("opening_cents"))
    return stock.unionByName(sales).join(opening, "material_id", "left").select(
        F.coalesce("material_id", F.lit(UNKNOWN_KEY)).cast("long").alias("_k"), "request_id", "received_at", "material_id", kind.alias("kind"),
        F.when(kind.isin(1, 2), F.coalesce((F.col("quantity") * 100).cast("long"), F.lit(BEYOND_STOCK))).alias("cents"), "opening_cents", "pre", "is_stock")


def _apply(key, pdfs, state):
    (k,) = key
    frames = [p for p in pdfs]
    new = pd.concat(frames, ignore_index=True) if frames else None
    if k == UNKNOWN_KEY:
        if new is not None and len(new):
            yield pd.DataFrame({"request_id": new["request_id"], "material_id": None,
                                "outcome": new["pre"], "balance_cents": None, "is_stock": True,
                                "received_at": new["received_at"], "moved_cents": 0})
        return
    if state.exists:
        bal, last_ts, last_id, b_ts, b_id, b_kind, b_cents, b_pre, b_stock = state.get
        b_ts, b_id, b_kind = list(b_ts), list(b_id), list(b_kind)
        b_cents, b_pre, b_stock = list(b_cents), list(b_pre), list(b_stock)
    else:
        bal = int(new["opening_cents"].iloc[0]) if new is not None and len(new) else 0
        last_ts, last_id, b_ts, b_id, b_kind, b_cents, b_pre, b_stock = -(1 << 62), -1, [], [], [], [], [], []
    out = []
    if new is not None:
        ts_us = new["received_at"].astype("int64").to_numpy() // 1000
        seen = set(b_id)
        for i in range(len(new)):
            rid = int(new["request_id"].iloc[i])
            if rid in seen:
                continue
            seen.add(rid)
            t = int(ts_us[i])
            c = new["cents"].iloc[i]
            row = (t, rid, int(new["kind"].iloc[i]), 0 if pd.isna(c) else int(c), new["pre"].iloc[i],
                   bool(new["is_stock"].iloc[i]))
            if (t, rid) <= (last_ts, last_id):
                out.append((rid, "late", None, row[5], t, 0))
                continue
            b_ts.append(row[0]); b_id.append(row[1]); b_kind.append(row[2])
            b_cents.append(row[3]); b_pre.append(row[4]); b_stock.append(row[5])
    wm_us = state.getCurrentWatermarkMs() * 1000
    order = sorted(range(len(b_ts)), key=lambda i: (b_ts[i], b_id[i]))
    keep = []
    for i in order:
        if b_ts[i] > wm_us:
            keep.append(i)
            continue
        kind, q, before = b_kind[i], b_cents[i], bal
        if kind == 1:
            bal += q
            outcome = "accepted"
        elif kind == 2:
            if q > bal:
                outcome = "insufficient_stock"
            else:
                bal -= q
                outcome = "accepted"
        else:
            outcome = b_pre[i]
        last_ts, last_id = b_ts[i], b_id[i]
        out.append((b_id[i], outcome, bal, b_stock[i], b_ts[i], bal - before))
    pick = lambda xs: [xs[i] for i in keep]
    state.update((bal, last_ts, last_id, pick(b_ts), pick(b_id), pick(b_kind), pick(b_cents),
                  pick(b_pre), pick(b_stock)))
    if keep:
        state.setTimeoutTimestamp(min(b_ts[i] for i in keep) // 1000 + 1)
    if out:
        rids, outc, bals, stk, tss, moved = zip(*out)
        yield pd.DataFrame({"request_id": np.array(rids, dtype=np.int64), "material_id": k,
                            "outcome": list(outc), "balance_cents": pd.array(bals, dtype="Int64"),
                            "is_stock": list(stk),
                            "received_at": pd.to_datetime(np.array(tss, dtype=np.int64), unit="us", utc=True),
                            "moved_cents": np.array(moved, dtype=np.int64)})


def ledger_stream(events: DataFrame, lateness: str) -> DataFrame:
    """The stateful part: events in, decided events out (append mode)."""
    return (events.withWatermark("received_at", lateness)
            .groupBy("_k")
            .applyInPandasWithState(_apply, EVENT_OUT, STATE, "append", GroupStateTimeout.EventTimeTimeout))


def append_movements(spark: SparkSession, sink: str, movements: str, checkpoint: str, first_id: int) -> None:
    """Append a ledger row to ``movements`` for each request or sale in ``sink`` that moved stock.

    A second file stream follows the committed files of the first, so a restart
    neither loses nor repeats a row. The id of a row is ``first_id`` plus that of its
    request: keep ``first_id`` for the life of the stream, above all other ids of the
    ledger. Requests that the stream still holds follow once it has decided them.
    Late ones are only decided in the final table, so they get no row here.
    """
    moved = spark.readStream.schema(EVENT_OUT).parquet(sink).where("moved_cents != 0")
    rows = moved.select(
        (F.lit(first_id) + F.col("request_id")).cast("long").alias("movement_id"), "material_id",
        F.when(F.col("moved_cents") > 0, "RECEIPT").otherwise("ISSUANCE").alias("movement_type"),
        (F.abs("moved_cents") / 100).cast("decimal(12,2)").alias("quantity"), F.to_date("received_at").alias("movement_date"),
        F.lit(None).cast("long").alias("project_id"), F.concat(F.lit("Request "), F.col("request_id")).alias("remarks"))
    run_available(rows.writeStream.format("parquet").option("path", movements).outputMode("append"), checkpoint)


def _final(decided: DataFrame) -> DataFrame:
    """One row per request: a decided outcome wins over 'late' repeats."""
    rank = F.when(F.col("outcome") == "late", F.lit(1)).otherwise(F.lit(0))
    return decided.groupBy("request_id").agg(
        F.min_by(F.struct("material_id", "outcome", "balance_cents", "is_stock", "received_at"),
                 F.struct(rank, F.col("received_at"))).alias("r")).select("request_id", "r.*")


def drain(decided: DataFrame, all_events: DataFrame, materials: DataFrame) -> DataFrame:
    """Decide the events the stream still holds, from the last emitted balances.

    A material with an event that came after later ones were applied is
    decided anew from its opening stock, as every later balance may differ.
    """
    d = _final(decided).where(F.col("outcome") != "late")
    order = F.struct("received_at", "request_id")
    last = (d.where(F.col("material_id").isNotNull() & F.col("balance_cents").isNotNull())
            .groupBy("material_id").agg(F.max_by("balance_cents", order).alias("_b"), F.max(order).alias("_at")))
    late = (all_events.join(d.select("request_id"), "request_id", "left_anti").join(last, "material_id")
            .where(order < F.col("_at")).select("material_id").distinct())
    d, last = d.join(late, "material_id", "left_anti").select(d.columns), last.join(late, "material_id", "left_anti")
    openings = materials.select("material_id", "current_stock").join(last, "material_id", "left").select(
        "material_id", F.when(F.col("_b").isNotNull(), (F.col("_b") / 100).cast("decimal(14,2)")).otherwise(F.col("current_stock")).alias("current_stock"))
    rest = all_events.join(d.select("request_id"), "request_id", "left_anti")
    unknown = rest.where(F.col("kind") == 9).select(
        "request_id", F.lit(None).cast("long").alias("material_id"), F.col("pre").alias("outcome"),
        F.lit(None).cast("long").alias("balance_cents"), "is_stock", "received_at")
    moves = rest.where(F.col("kind") != 9).select(
        "request_id", "received_at", "material_id",
        F.when(F.col("kind") == 1, "RECEIPT").when(F.col("kind") == 2, "ISSUANCE").alias("movement_type"),
        (F.col("cents") / 100).try_cast("decimal(12,2)").alias("quantity"), "pre", "is_stock")
    folded = guarded_balances(openings, moves.drop("pre", "is_stock"))
    decided_rest = moves.select("request_id", "pre", "is_stock").join(folded, "request_id").select(
        "request_id", "material_id", F.coalesce("pre", "outcome").alias("outcome"),
        (F.col("balance_after") * 100).cast("long").alias("balance_cents"), "is_stock",
        F.lit(None).cast("timestamp").alias("received_at"))
    return d.unionByName(unknown).unionByName(decided_rest)


def stock_ledger_stream(spark: SparkSession, source: str, users: DataFrame, materials: DataFrame,
                        sink: str, checkpoint: str, lateness: str = LATENESS["api_requests"],
                        max_files: int | None = None, movements: str | None = None, first_id: int = 0) -> DataFrame:
    """Run the ledger stream over everything available, then return the final table.

    With a folder for ``movements``, accepted ones are appended there (see ``append_movements``).
    Columns: request_id, material_id, outcome, balance_after, status (from
    the balance after the request and the material's reorder level).
    """
    events = ledger_events(stream_table(spark, source, "api_requests", max_files), users, materials)
    run_available(ledger_stream(events, lateness).writeStream.format("parquet")
                  .option("path", sink).outputMode("append"), checkpoint)
    if movements:
        append_movements(spark, sink, movements, f"{checkpoint.rstrip('/')}-movements", first_id)
    decided = spark.read.schema(EVENT_OUT).parquet(sink)
    static = spark.read.schema(stream_table(spark, source, "api_requests").schema).parquet(source).distinct()
    final = drain(decided, ledger_events(static, users, materials), materials)
    lv = materials.select("material_id", "reorder_level")
    out = final.where("is_stock").join(lv, "material_id", "left")
    bal = (F.col("balance_cents") / 100).cast("decimal(14,2)")
    return out.select("request_id", "material_id", "outcome", bal.alias("balance_after"),
                      F.when(F.col("material_id").isNotNull() & F.col("balance_cents").isNotNull(),
                             stock_status(bal, "reorder_level")).alias("status"))


ship_by_value(__name__)
