"""The bitmap that keeps rows without partners out of shuffles."""

from pyspark.sql import functions as F

from steelyard.llm import similarity_join
from steelyard.llm.common import prepare
from steelyard.llm.sieve import Sieve, sieve_of


def test_holds_every_number_and_few_others(spark):
    prepare(spark)
    rows = spark.range(-3000, 3000, 1, 4).withColumn("held", F.col("id") * 7919)
    listed = sieve_of(rows, "held").listed
    assert rows.filter(~listed(F.col("held"))).count() == 0
    assert rows.filter(listed(F.col("held") + 1)).count() < 10


def test_numbers_of_two_rows(spark):
    prepare(spark)
    rows = spark.range(0, 4000, 1, 4).selectExpr("id % 3000 as number")  # those below 1000 come twice
    shared = Sieve(rows, lambda batch: batch.column(0).to_numpy(), least=2)
    found = {r["number"] for r in rows.filter(shared.listed(F.col("number"))).collect()}
    assert set(range(1000)) <= found and len(found) < 1010


def test_texts_without_neighbours_keep_their_shingles(documents, monkeypatch):
    """Only texts that share much of their head send it on to the search for neighbours."""
    texts = [" ".join(f"w{i}x{k}" for k in range(80)) for i in range(50)]
    sent, search = [], similarity_join.candidate_regions
    monkeypatch.setattr(similarity_join, "candidate_regions", lambda sets, percent: sent.append(sets.count()) or search(sets, percent))
    found = similarity_join.near_duplicates(documents([*texts, texts[7] + " more"])).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {**{i: i for i in range(50)}, 50: 7}
    assert sent == [2]
