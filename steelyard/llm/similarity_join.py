"""Near duplicates: an exact join of documents by the Jaccard distance of their shingle sets.

The Jaccard distance is a metric, so regions around pivots can be joined one by
one. Two documents within distance r of each other meet in the region of the
pivot nearest to one of them if every document also visits the regions of all
pivots at most 2r farther than its nearest (triangle inequality).

Most documents are at distance 1 from all others, where no pivot tells them
apart. The outermost pivots are therefore single shingles: only documents that
share one of their rarest shingles enter a common region. Inside, documents serve
as pivots, and regions are joined recursively.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from steelyard.llm.codepoints import slices
from steelyard.llm.components import connected_components
from steelyard.llm.shingles import mixed, shingle_sets, shingles
from steelyard.llm.sieve import Sieve, sieve_of
from steelyard.session import materialize

WIDTH = 5
PERCENT = 80
#: Shingles of a region that one task joins; larger regions are split over the cluster.
REGION_SHINGLES = 1_000_000
#: Pivots of a region, regions split in one round, and documents compared without pivots.
PIVOTS, SPLIT_AT_ONCE, LEAF = 8, 500, 24
_LINK = "node long, root long"


class Region:
    """Documents of one region, with the documents of each shingle."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent, self.radius = percent, 1 - percent / 100 + 1e-9
        self.sizes = np.array([len(s) for s in sets], np.int64)
        _, self.codes = np.unique(np.concatenate(sets), return_inverse=True)
        self.ends = np.concatenate(([0], np.cumsum(self.sizes)))
        order = np.argsort(self.codes, kind="stable")
        self.holders = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.first = np.concatenate(([0], np.cumsum(np.bincount(self.codes))))
        self.group = np.arange(len(sets))

    def distances(self, i: int) -> np.ndarray:
        """Distances of document i to all; links it with those close enough."""
        codes = self.codes[self.ends[i]:self.ends[i + 1]]
        counts = self.first[codes + 1] - self.first[codes]
        places = np.arange(counts.sum()) + np.repeat(self.first[codes] - np.cumsum(counts) + counts, counts)
        shared = np.bincount(self.holders[places], minlength=len(self.sizes))
        union = self.sizes[i] + self.sizes - shared
        groups = np.unique(self.group[100 * shared >= self.percent * union])
        if len(groups) > 1:
            self.group[np.isin(self.group, groups)] = groups[0]
        return 1 - shared / union

    def join(self, members: np.ndarray) -> None:
        """Link all pairs of members that are close enough, or see that they are linked already."""
        if len(np.unique(self.group[members])) < 2:
            return
        if len(members) <= LEAF:
            for i in members:
                self.distances(i)
            return
        pivots = members[np.linspace(0, len(members) - 1, PIVOTS).astype(int)]
        to_pivots = np.stack([self.distances(p)[members] for p in pivots])
        visits = to_pivots <= to_pivots.min(axis=0) + 2 * self.radius
        if visits.sum(axis=1).max() <= 0.7 * len(members):
            for cell in visits:
                self.join(members[cell])
            return
        for k, i in enumerate(members):  # no pivot separates these: compare what the triangle inequality leaves
            close = (np.abs(to_pivots - to_pivots[:, k:k + 1]) <= self.radius).all(axis=0)
            if (self.group[members[close]] != self.group[i]).any():
                self.distances(i)


def _join_region(percent: int):
    def joined(region: pa.Table) -> pa.Table:
        nodes = region.column("node").to_numpy()
        order = np.argsort(nodes)
        values = region.column("shingles").combine_chunks()
        values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
        flat, ends = values.values.to_numpy(), values.offsets.to_numpy()
        found = Region([flat[ends[i]:ends[i + 1]] for i in order], percent)
        found.join(np.arange(len(order)))
        nodes = nodes[order]
        return pa.table({"node": pa.array(nodes, pa.int64()), "root": pa.array(nodes[found.group], pa.int64())})

    return joined


def _heads(batch: pa.RecordBatch, width: int, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shingles of all texts of a batch, the text that each is from, whether it is in that text's head, and the size of each text's set."""
    sets = [found for texts in slices(batch.column("text")) for found in shingle_sets(texts, width)]
    sizes = np.array([len(found) for found in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return np.concatenate([np.zeros(0, np.int64), *sets]), owner, place <= 2 * (sizes * (100 - percent) // 100)[owner], sizes


def _shared_heads(texts: DataFrame, width: int, percent: int) -> tuple[Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], str]:
    """A function for ``mapInArrow``, and its columns: the size ``n`` and two hashes of each text's set, and the shared part of its head.

    ``head`` is empty where too few of its shingles are in other texts for a
    neighbour (see ``candidate_regions``). Most texts have none, so their
    shingles never leave the task that makes them.
    """

    def head(batch: pa.RecordBatch) -> np.ndarray:
        values, _, inside, _ = _heads(batch, width, percent)
        return values[inside]

    shared = Sieve(texts.select("text"), head, least=2)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, owner, inside, sizes = _heads(batch, width, percent)
            ends = np.concatenate(([0], np.cumsum(sizes)))
            sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(values.view(np.uint64) ^ np.uint64(seed))))) for seed in (1, 2)]
            inside[inside] = shared.holds(values[inside])
            surely = -(-sizes * percent // 100) * (100 - percent) // 100 + 1
            inside &= (np.bincount(owner[inside], minlength=len(sizes)) >= surely)[owner]
            heads = np.concatenate(([0], np.cumsum(np.bincount(owner[inside], minlength=len(sizes))))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array(sizes.astype(np.int32)), *(pa.array((s[ends[1:]] - s[ends[:-1]]).view(np.int64)) for s in sums),
                 pa.ListArray.from_arrays(pa.array(heads), pa.array(values[inside]))], ["node", "n", "h1", "h2", "head"])

    return keyed, "node long, n int, h1 long, h2 long, head array<long>"


def candidate_regions(sets: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``region`` of documents that may have a neighbour; ``sets`` has no equal sets.

    With n shingles, at most a = n (100 - percent) / 100 of a document's shingles
    are missing in a neighbour. So the first 2a + 1 of both (in the order of their
    hashes) share a + 1 for the smaller one. Ordering these again by how many
    documents hold them, rarest first, the two must share one of all but the last
    a. Shingles that no other document holds come first and lead nowhere. Regions
    of all shingles that share documents are one.
    """
    missing = lambda n: F.floor(n * (100 - percent) / 100).cast("int")
    rows = sets.select("node", "n", F.explode("head").alias("shingle"))
    held = rows.groupBy("shingle").agg(F.count("*").alias("holders")).filter("holders > 1")
    common = F.array_sort(F.collect_list(F.struct("holders", "shingle")))
    surely = missing(F.ceil(F.col("n") * percent / 100)) + 1
    rarest = (rows.join(held, "shingle").groupBy("node", "n").agg(common.alias("common"))
              .withColumn("_most", F.size("common") - surely + 1).filter("_most > 0")
              .select("node", F.explode(F.slice("common", F.lit(1), F.col("_most"))["shingle"]).alias("shingle")))
    rarest = materialize(rarest)
    least = rarest.groupBy("shingle").agg(F.min("node").alias("b"), F.count("*").alias("_n")).filter("_n > 1")
    return connected_components(rarest.join(least, "shingle").select(F.col("node").alias("a"), "b")).withColumnRenamed("component", "region")


def split_regions(members: DataFrame, percent: int, most: int) -> tuple[DataFrame, DataFrame | None]:
    """Split regions of more than ``most`` shingles around pivots until none is left.

    A round takes the largest regions, a bounded number of them, and gives each
    document to the cells that it visits. A region that does not get smaller so is
    dealt into blocks instead, and every pair of blocks becomes a region, which is
    joined as it is. Returns
    the members of all regions and the links of documents to pivots.
    """
    links, stuck = None, set()
    members = members.select("node", "region", "shingles", F.lit(False).alias("dealt"))
    while True:
        big = (members.filter("not dealt").groupBy("region").agg(F.sum(F.size("shingles")).alias("weight"), F.count("*").alias("rows"))
               .filter((F.col("weight") > most) & (F.col("rows") > 2)).orderBy(F.desc("weight")).limit(SPLIT_AT_ONCE).collect())
        if not big:
            return members, links
        weights = {row["region"]: row["weight"] for row in big}
        chosen = F.col("region").isin(list(weights))
        place = F.pmod(F.xxhash64("node"), F.lit(PIVOTS))
        pivots = {}
        for row in (members.filter(chosen).groupBy("region", place.alias("place"))
                    .agg(F.min_by(F.struct("node", "shingles"), F.xxhash64("node", F.lit(1))).alias("pivot")).collect()):
            pivots.setdefault(row["region"], []).append((row["pivot"]["node"], np.array(row["pivot"]["shingles"])))

        def cells(batches: Iterator[pa.RecordBatch], blocks=frozenset(stuck)) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                out = []
                for row in batch.to_pylist():
                    region, own = row["region"], np.array(row["shingles"])
                    if region in blocks:
                        count = 2 * weights[region] // most + 2
                        mine = hash((row["node"], 5)) % count
                        out += [{**row, "parent": region, "cell": min(mine, k) * count + max(mine, k), "root": None, "dealt": True} for k in range(count)]
                        continue
                    shared = np.array([np.isin(own, other, assume_unique=True).sum() for _, other in pivots[region]])
                    union = np.array([len(other) for _, other in pivots[region]]) + len(own) - shared
                    away, near = 1 - shared / union, 100 * shared >= percent * union
                    visited = away <= away.min() + 2 * (1 - percent / 100) + 1e-9
                    out += [{**row, "parent": region, "cell": k, "root": pivots[region][k][0] if near[k] else None, "dealt": False}
                            for k in np.flatnonzero(visited).tolist()]
                yield pa.RecordBatch.from_pylist(out, schema)

        schema = pa.schema([("node", pa.int64()), ("region", pa.int64()), ("shingles", pa.list_(pa.int64())),
                            ("parent", pa.int64()), ("cell", pa.int64()), ("root", pa.int64()), ("dealt", pa.bool_())])
        dealt = materialize(members.filter(chosen).select("node", "region", "shingles").mapInArrow(
            cells, "node long, region long, shingles array<long>, parent long, cell long, root long, dealt boolean")
            .withColumn("region", F.xxhash64("parent", "cell")))
        near = dealt.filter("root is not null").select("node", "root")
        links = near if links is None else links.union(near)
        stuck = {row["region"] for row in dealt.groupBy("region", "parent").agg(F.sum(F.size("shingles")).alias("weight")).collect()
                 if row["parent"] not in stuck and row["weight"] > 0.7 * weights[row["parent"]]}
        members = materialize(members.filter(~chosen).union(dealt.select(members.columns)))


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = WIDTH,
                    percent: int = PERCENT, region_shingles: int = REGION_SHINGLES) -> DataFrame:
    """The group of each document among documents linked by similar texts.

    A document's set holds its distinct runs of ``width`` words (blanks separate
    words, A-Z equals a-z), or all its words if there are fewer. Documents link
    when their sets share at least ``percent`` per cent of what either has, and a
    group is what links reach. Sets are compared by 64-bit hashes of the shingles.

    Returns a row per document: the id, ``n_shingles`` and ``component_id``, the
    smallest id of its group. Null or blank texts have no shingles and stay alone,
    as does a text without neighbours. Ids are whole numbers.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("node"), F.col(text_column).alias("text"))
    keyed = materialize(texts.mapInArrow(*_shared_heads(texts, width, percent)))
    distinct = (keyed.filter("size(head) > 0").groupBy("h1", "h2")
                .agg(F.min("node").alias("node"), F.first("n").alias("n"), F.first("head").alias("head")).filter("node is not null"))
    regions = materialize(candidate_regions(distinct, percent))
    members = texts.filter(sieve_of(regions, "node").listed(F.col("node"))).join(regions, "node")  # most texts need no shuffle
    members = materialize(members.select("node", "region", shingles(F.col("text"), width).alias("shingles")))
    members, links = split_regions(members, percent, region_shingles)
    found = members.groupBy("region").applyInArrow(_join_region(percent), _LINK)
    if links is not None:
        found = connected_components(found.union(links).select(F.col("node").alias("a"), F.col("root").alias("b"))).toDF("node", "root")
    first = keyed.filter("n > 0").groupBy("h1", "h2").agg(F.min("node").alias("first"))
    alone = F.when(F.col("n") > 0, F.col("first")).otherwise(F.col("node"))
    return (keyed.join(first, ["h1", "h2"], "left").withColumn("first", alone)
            .join(found.select(F.col("node").alias("first"), "root"), "first", "left")
            .select(F.col("node").alias(id_column), F.col("n").cast("long").alias("n_shingles"),
                    F.coalesce("root", "first").alias("component_id")))
