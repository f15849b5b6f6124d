"""Find phrases whose words occur together far more often than by chance.

Texts are counted by fingerprints: prefix sums of a polynomial over the hashes of the
words give the fingerprint of every run of words at once. Only fingerprints and
counts travel. A phrase is frequent only if all its parts are, so words, pairs and
longer runs are counted in three passes, each led by a bit table of what the pass
before found. A last pass gives each frequent fingerprint a check value and one place,
where its words are then read. Runs of different words under one
fingerprint show by their check values and are counted again by their words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window as W, functions as F

from steelyard.llm.codepoints import slices
from steelyard.llm.shingles import mixed
from steelyard.session import materialize

LONGEST, LEAST_COUNT, TOP = 5, 100, 2000
#: Language of documents that name none.
UNKNOWN = "und"
#: The largest bit table sent to all tasks: 128 MB.
MOST_BITS = 30
_MARKS = ".,;:!?\n\v\f\r"
_PIECE, _WORD = re.compile(f"[{_MARKS}]"), re.compile(r"[^ \t]+")
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
_BASE = 0x9E3779B97F4A7C15
_RUNS = "lang string, size int, print long, check long, n long, doc long, place int"


def pieces_of(text: str) -> list[list[str]]:
    """The words of a text, A-Z in lower case, in pieces that end at punctuation and line breaks."""
    return [_WORD.findall(piece) for piece in _PIECE.split(text.translate(_LOWER))]


def _word_hashes(data: np.ndarray, first: np.ndarray, length: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of each word: a polynomial over its bytes, by prefix sums."""
    codes = np.random.default_rng(seed).integers(1, 2**63, 256).astype(np.uint64)
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    powers = np.cumprod(np.full(length.max(), _BASE, np.uint64))
    begin = np.cumsum(length) - length
    place = np.arange(length.sum()) - np.repeat(begin, length)
    return mixed(np.add.reduceat(codes[data[place + np.repeat(first, length)]] * powers[place], begin))


def _prints(words: np.ndarray, sizes: range, language: np.ndarray) -> dict[int, np.ndarray]:
    """The fingerprint of the run of each size that starts at each word."""
    count = len(words)
    powers = np.concatenate(([np.uint64(1)], np.cumprod(np.full(count, _BASE, np.uint64))))
    back = np.concatenate(([np.uint64(1)], np.cumprod(np.full(count, pow(_BASE, -1, 2**64), np.uint64))))
    sums = np.concatenate(([np.uint64(0)], np.cumsum(words * powers[:count])))
    return {k: mixed((sums[k:] - sums[:max(0, count - k + 1)]) * back[:max(0, count - k + 1)] + language[:max(0, count - k + 1)] + np.uint64(k)) for k in sizes if k <= count}


def marked(table: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Which fingerprints have both their bits set in a ``bit_table``."""
    def is_set(numbers: np.ndarray) -> np.ndarray:
        places = numbers & np.uint64(len(table) * 64 - 1)
        return (table[places >> np.uint64(6)] >> (places & np.uint64(63))) & np.uint64(1) == 1

    found = is_set(prints)
    some = np.flatnonzero(found)
    found[some] = is_set(prints[some] >> np.uint64(32))
    return found


class RunCounter:
    """Counts the runs of words of several texts at once.

    ``table`` marks the fingerprints of frequent runs of ``known`` words; a longer run
    counts only if all its parts of that size are marked. Without ``known`` words, a
    run counts only if it is marked itself. ``bits`` cuts the fingerprints down.
    """

    def __init__(self, sizes: range, known: int = 0, table: np.ndarray | None = None, bits: int = 64):
        self.sizes, self.known, self.table, self.mask = sizes, known, table, np.uint64(2**bits - 1)

    def count(self, texts: list[str], languages: list[str], docs: list[int]) -> Iterator[pa.RecordBatch]:
        """Rows of ``_RUNS``: each distinct run with its count and one place, the index of its first word in a text."""
        raw = [t.encode("utf-8", "surrogatepass") for t in texts]
        data = np.frombuffer(b"\n".join([*raw, b""]), np.uint8)
        mark = np.isin(data, np.frombuffer(_MARKS.encode(), np.uint8))
        inside = ~mark & (data != 32) & (data != 9)
        edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).astype(np.int8)))
        first, length = edges[::2], edges[1::2] - edges[::2]
        if not len(first):
            return
        piece = np.cumsum(mark, dtype=np.int64)[first]
        begins = np.searchsorted(first, np.cumsum([0, *(len(r) + 1 for r in raw[:-1])]))
        text = np.repeat(np.arange(len(raw)), np.diff(np.append(begins, len(first))))
        names, which = np.unique(languages, return_inverse=True)
        codes = mixed(np.array([hash_text(name) for name in names], np.uint64))[which][text]
        parts = range(min(self.known or 1, self.sizes[0]), self.sizes[-1] + 1)
        prints = {k: p & self.mask for k, p in _prints(_word_hashes(data, first, length, 21), parts, codes).items()}
        checks = _prints(_word_hashes(data, first, length, 22), self.sizes, codes)
        whole = marked(self.table, prints[self.known]) if self.known in prints else None
        for size in self.sizes:
            if size not in prints:
                continue
            valid = piece[:len(first) - size + 1] == piece[size - 1:]
            for shift in range(size - self.known + 1 if self.known else 0):
                valid = valid & whole[shift:shift + len(valid)]
            if self.table is not None and not self.known:
                valid = valid & marked(self.table, prints[size])
            at = np.flatnonzero(valid)
            if not len(at):
                continue
            print_, check = prints[size][at], checks[size][at]
            order = np.argsort(print_, kind="stable")
            new = np.diff(print_[order]) != 0
            if (~new & (np.diff(check[order]) != 0)).any():
                order = np.lexsort((check, print_))
                new = (np.diff(print_[order]) != 0) | (np.diff(check[order]) != 0)
            starts = np.concatenate(([0], np.flatnonzero(new) + 1))
            chosen = order[starts]
            where = text[at[chosen]]
            yield pa.RecordBatch.from_pydict({
                "lang": pa.DictionaryArray.from_arrays(pa.array(which[where], pa.int32()), pa.array(names.tolist(), pa.string())).cast(pa.string()),
                "size": pa.array(np.full(len(starts), size, np.int32)), "print": pa.array(print_[chosen].view(np.int64)),
                "check": pa.array(check[chosen].view(np.int64)), "n": pa.array(np.diff(np.append(starts, len(at)))),
                "doc": pa.array(np.array(docs, np.int64)[where]), "place": pa.array((at[chosen] - begins[where]).astype(np.int32))})


def hash_text(text: str) -> int:
    """A 64-bit number made from a short text."""
    value = 0
    for byte in text.encode("utf-8", "surrogatepass"):
        value = (value * 257 + byte + 1) % 2**64
    return value


def _runs(texts: DataFrame, counter: RunCounter, columns: str = _RUNS) -> DataFrame:
    """The distinct runs of some texts at a time, with some of the columns of ``_RUNS``."""
    names = [column.split()[0] for column in columns.split(", ")]

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for some in slices(batch.column("text")):
                here = batch.slice(done, len(some))
                for found in counter.count(some, here.column("lang").to_pylist(), here.column("doc").to_pylist()):
                    yield found.select(names)
                done += len(some)

    return texts.mapInArrow(runs, columns)


def _counted(texts: DataFrame, counter: RunCounter) -> DataFrame:
    """How often each fingerprint occurs in all texts; it stands for the language and the size of a run, too."""
    return _runs(texts, counter, "print long, n long").groupBy("print").agg(F.sum("n").alias("n"))


def _counted_words(texts: DataFrame, least_count: int, bits: int) -> DataFrame:
    """How often each frequent word occurs, and a row without fingerprint for all rare words of a language."""
    words = _runs(texts, RunCounter(range(1, 2), bits=bits), "lang string, print long, n long").groupBy("lang", "print").agg(F.sum("n").alias("n"))
    return words.groupBy("lang", F.when(F.col("n") >= least_count, F.col("print")).alias("print")).agg(F.sum("n").alias("n"))


def _placed(texts: DataFrame, prints: DataFrame, bits: int) -> DataFrame:
    """Add the lowest and highest check value, the language, the size and the first place of each frequent fingerprint."""
    counter = RunCounter(range(1, LONGEST + 1), table=bit_table(prints.select("print")), bits=bits)
    places = _runs(texts, counter).groupBy("lang", "size", "print").agg(
        F.min("check").alias("low"), F.max("check").alias("high"), F.min("doc").alias("doc"), F.min_by("place", "doc").alias("place"))
    first = F.min(F.struct("doc", "place", "lang", "size")).alias("first")
    return (prints.join(places, "print").groupBy("print", "n").agg(F.min("low").alias("low"), F.max("high").alias("high"), first)
            .select("print", "n", "low", "high", "first.*"))


def bit_table(prints: DataFrame) -> np.ndarray:
    """A table of bits, as 64-bit numbers, with two bits set for every fingerprint ``print``.

    The places of the bits are the lower and the upper half of the fingerprint.
    The table has about 32 bits for each one, and never more than 2 to the power
    ``MOST_BITS``. A table too small for its fingerprints lets more runs through to
    be counted, and loses none.
    """
    bits = min(MOST_BITS, max(16, (32 * prints.count()).bit_length()))
    half = prints.select(F.explode(F.array("print", F.shiftrightunsigned("print", 32))).alias("half"))
    place = F.col("half").bitwiseAND(F.lit(2**bits - 1))
    words = half.select(F.shiftright(place, 6).alias("word"), F.expr("shiftleft(1L, cast(half & 63 as int))").alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    found, table = words.toArrow(), np.zeros(2**(bits - 6), np.uint64)
    table[found.column("word").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return table


def _read_words(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the words of each run, from the text with the number ``doc``, joined by spaces."""
    wanted = materialize(runs.groupBy("doc").agg(F.collect_list(F.struct("place", "size")).alias("runs")))
    table = bit_table(wanted.select(F.col("doc").alias("print")))

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The texts that may be wanted, equal ones once for each task."""
        seen = set()
        for batch in batches:
            docs = batch.column("doc").to_pylist()
            fresh = [i for i in np.flatnonzero(marked(table, batch.column("doc").to_numpy().view(np.uint64))).tolist() if not (docs[i] in seen or seen.add(docs[i]))]
            yield batch.take(pa.array(fresh, pa.int64()))

    held = texts.select("doc", "text").mapInArrow(chosen, "doc long, text string").join(wanted, "doc").groupBy("doc").agg(F.first("text").alias("text"), F.first("runs").alias("runs"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, found in zip(*(batch.column(name).to_pylist() for name in ("doc", "text", "runs"))):
                words = [word for piece in pieces_of(text) for word in piece]
                yield pa.RecordBatch.from_pydict({
                    "doc": pa.array([doc] * len(found), pa.int64()), "place": pa.array([r["place"] for r in found], pa.int32()),
                    "size": pa.array([r["size"] for r in found], pa.int32()), "phrase": [" ".join(words[r["place"]:r["place"] + r["size"]]) for r in found]})

    phrases = held.mapInArrow(read, "doc long, place int, size int, phrase string").distinct()
    return runs.join(phrases, ["doc", "place", "size"])


def _counted_by_words(texts: DataFrame, mixed_runs: DataFrame, bits: int) -> DataFrame:
    """Count the runs whose fingerprints stand for different words by the words themselves."""
    table = bit_table(mixed_runs.select("print"))
    counter = RunCounter(range(1, LONGEST + 1), bits=bits)

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                words = [word for piece in pieces_of(text) for word in piece]
                for runs in counter.count([text], [lang], [0]):
                    # Every distinct run is listed once with its count, by fingerprint and check value.
                    size = runs.column("size")[0].as_py()
                    chosen = runs.filter(pa.array(marked(table, runs.column("print").to_numpy().view(np.uint64))))
                    places = chosen.column("place").to_pylist()
                    yield pa.RecordBatch.from_pydict({"lang": chosen.column("lang"), "size": chosen.column("size"), "print": chosen.column("print"),
                                                      "n": chosen.column("n"), "phrase": pa.array([" ".join(words[i:i + size]) for i in places], pa.string())})

    return (texts.mapInArrow(spelled, "lang string, size int, print long, n long, phrase string")
            .join(mixed_runs.select("print"), "print", "left_semi")
            .groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")))


def frequent_runs(documents: DataFrame, least_count: int = LEAST_COUNT, bits: int = 64) -> tuple[DataFrame, DataFrame]:
    """All runs of one to five words that occur at least ``least_count`` times in a language, and the words of each language.

    Returns (``lang``, ``size``, ``phrase``, ``n``) and (``lang``, ``total``). ``bits`` cuts
    fingerprints down, which only makes more of them coincide.
    """
    text = F.coalesce("text", F.lit(""))
    texts = documents.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), text.alias("text"), F.xxhash64(text).alias("doc"))
    words = materialize(_counted_words(texts, least_count, bits))
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    levels = [words.filter("print is not null").select("print", "n")]
    for known, sizes in ((1, range(2, 3)), (2, range(3, LONGEST + 1))):
        counter = RunCounter(sizes, known, bit_table(levels[-1].select("print")), bits)
        levels.append(materialize(_counted(texts, counter).filter(F.col("n") >= least_count)))
    frequent = levels[0].union(levels[1]).union(levels[2]).groupBy("print").agg(F.sum("n").alias("n"))
    runs = materialize(_placed(texts, frequent, bits))
    same = F.col("low") == F.col("high")
    phrases = _read_words(texts, runs.filter(same)).select("lang", "size", "phrase", "n")
    coinciding = runs.filter(~same)
    if not coinciding.isEmpty():
        phrases = phrases.union(_counted_by_words(texts, coinciding, bits).filter(F.col("n") >= least_count).select("lang", "size", "phrase", "n"))
    return materialize(phrases), totals


def _words(phrase: str, first: Column | int, count: Column | int) -> Column:
    """Some of the words of a phrase, as a phrase."""
    return F.array_join(F.slice(F.split(phrase, " "), first, count), " ")


def collocations(documents: DataFrame, least_count: int = LEAST_COUNT, top: int = TOP, bits: int = 64) -> DataFrame:
    """The phrases of two to five words that hold together best, for each language.

    ``documents`` has ``lang`` (null: ``und``) and ``text`` (null: empty). A phrase
    with ``a`` places is cut in two at each of its gaps. With ``l`` and ``r`` places of the
    parts among ``n`` words, the cut scores 1000 a n / (l r), rounded down, and the
    lowest cut counts (of equals, the first). A phrase inside a longer one that
    occurs as often is left out. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``,
    ``n``, ``score``: the ``top`` phrases by score, then by places, then in the order of their bytes.
    """
    runs, totals = frequent_runs(documents, least_count, bits)
    long = runs.filter("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"))
    part = lambda name, count: runs.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    cuts = long.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select("*", _words("phrase", 1, F.col("cut")).alias("left"), _words("phrase", F.col("cut") + 1, F.col("size")).alias("right"))
    scored = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(F.broadcast(totals), "lang")
    whole = lambda name: f"cast({name} as decimal(19, 0))"
    score = F.expr(f"(1000 * {whole('a')} * {whole('total')}) div ({whole('l')} * {whole('r')})")
    best = scored.select("*", score.alias("score")).groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda k: F.transform(
        F.sequence(F.lit(1), F.col("size") - k + 1), lambda i: _words("phrase", i, k))))
    covered = long.filter("size > 2").select("lang", "a", F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = best.join(covered, ["lang", "phrase"], "left").filter(F.coalesce(F.col("longer") < F.col("a"), F.lit(True)))
    rank = F.row_number().over(W.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase"))
    return kept.select("*", rank.alias("rank")).filter(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")
