"""The text operators on small made-up rows: odd texts, ties, repeated rows and empty tables."""

import hashlib
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from steelyard.llm import (byte_bpe, exact_dedup, fingerprints, html_text, language, licenses, mixing, quality, token_files)
from steelyard.llm.common import tokenizer_file

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
ODD = [None, "", " ", " \n\t ", "A", "a", "don't 'sup it's  ''s\n'll", "naïve café 中文 12³ 😀", "x y\x1cz  \n", "word " * 4000, "a" * 3000]


def test_tokens_equal_tiktoken_and_decode_whole(documents):
    import tiktoken

    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    expected = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = documents(ODD).withColumn("t", byte_bpe.encode(F.col("text"), ranks))
    rows = rows.select("text", "t.ids", "t.offsets", byte_bpe.decode(F.col("t.ids"), ranks).alias("bytes")).collect()
    for row in rows:
        raw = (row["text"] or "").encode()
        assert row[1] == expected.encode_ordinary(row["text"] or "")
        assert bytes(row["bytes"]) == raw
        assert [bytes(raw[a:b]) for a, b in zip(row["offsets"], [*row["offsets"][1:], len(raw)])] == [expected.decode_single_token_bytes(i) for i in row[1]]


def test_long_and_short_pieces_merge_alike():
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    for piece in ("invoice", " re-entrant", "aaaaaaaaaaaaa", "éèß漢", "x", "abababab" * 7):
        raw = piece.encode()
        if raw not in ranks:
            assert byte_bpe.merge(raw, ranks) == byte_bpe.merge_long(raw, ranks)


def test_decode_of_null_and_empty_ids(spark):
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    rows = spark.createDataFrame([(1, None), (2, []), (3, [ranks[b"a"], ranks[b"b"]]), (4, None)], "id long, ids array<int>")
    for part in (rows, rows.filter("id < 3")):
        found = {r["id"]: r["bytes"] for r in part.select("id", byte_bpe.decode(rows["ids"], ranks).alias("bytes")).collect()}
        assert found == {k: v for k, v in {1: None, 2: b"", 3: b"ab", 4: None}.items() if k in found}


def test_exact_groups_keep_the_longest_then_the_smallest_id(documents):
    texts = ["a b", "ab", "a\tb ", "a  b", None, " ", "", "A b", "a b"]
    rows = {r["doc_id"]: r for r in exact_dedup.exact_groups(documents(texts)).collect()}
    assert [rows[i]["keep_id"] for i in range(9)] == [2, 2, 2, 2, 5, 5, 5, 7, 2]
    assert [rows[i]["group_size"] for i in range(9)] == [5, 5, 5, 5, 3, 3, 3, 1, 5]
    assert sorted(i for i in rows if rows[i]["kept"]) == [2, 5, 7]
    assert rows[0]["text_sha256"] == hashlib.sha256(b"ab").hexdigest()
    assert exact_dedup.exact_groups(documents([])).collect() == []


def test_mix_meets_targets_and_repeats_at_most_three_times(documents):
    rows = [(i, "w " * (i % 40), None, [None, "a", "b", "c"][i % 4] if i < 900 else "tiny") for i in range(904)]
    table = documents(rows)
    taken = mixing.words_taken(table).collect()
    assert len(taken) == len(rows) and taken and sorted(map(tuple, taken)) == sorted(map(tuple, mixing.words_taken(table).collect()))
    total, size = Counter(), Counter()
    for r in taken:
        total[r["source"]] += r["taken"]
        size[r["source"]] += r["size"]
        assert r["taken"] <= 3 * r["size"]
    for r in taken:
        assert r["source_size"] == size[r["source"]] and abs(total[r["source"]] - r["target"]) <= 2 * mixing.BLOCK_WORDS
    assert sum({r["source"]: r["target"] for r in taken}.values()) == pytest.approx(sum(size.values()))
    assert mixing.words_taken(documents([])).collect() == []


def test_mixed_documents_keep_columns_and_hold_the_words_taken(documents):
    table = documents([(i, f"n{i} " * 300, None, "ab"[i % 2]) for i in range(20)])
    mixed = mixing.mixed_documents(table)
    assert mixed.columns == table.columns
    words = Counter()
    for r in mixed.collect():
        assert set(r["text"].split()) == {f"n{r['doc_id']}"} and r["n_chars"] == len(r["text"])
        words[r["doc_id"]] += len(r["text"].split())
    assert words == {r["doc_id"]: r["taken"] for r in mixing.words_taken(table).collect() if r["taken"]}


def test_mix_takes_repeated_rows_and_null_ids_apart(documents):
    rows = [(i, " ".join(f"n{i}x{j}" for j in range(300)), None, "ab"[i % 2]) for i in range(8)]
    nameless = [(None, " ".join(f"{name}{j}" for j in range(300)), None, "a") for name in ("p", "q")]
    table = documents([*rows, rows[1], rows[1], *nameless])
    taken = mixing.words_taken(table).collect()
    assert len(taken) == 12 and all(r["taken"] <= 3 * r["size"] for r in taken)
    words, expected = Counter(), Counter()
    for r in mixing.mixed_documents(table).collect():
        own = r["text"].split()
        assert len(set(own)) == len(own) and len({w.rstrip("0123456789") for w in own}) == 1
        words[r["doc_id"]] += len(own)
    for r in taken:
        expected[r["doc_id"]] += r["taken"]
    assert words == +expected and words[None]


def test_languages_are_told_apart(documents):
    english, german = "the thing that they think ", "ich und nicht auch schön durch "
    table = documents([(i, (english, german)[i % 2] * 5, ("en", "de")[i % 2], None) for i in range(20)])
    profiles = language.learn(table)
    asked = documents([english, german, None, "", "123 !", "they"])
    found = [r[0]["lang"] for r in asked.orderBy("doc_id").select(language.identify(F.col("text"), profiles)).collect()]
    assert found == ["en", "de", "und", "und", "und", "en"]
    nothing = language.learn(documents([]))
    assert {r[0]["lang"] for r in asked.select(language.identify(F.col("text"), nothing)).collect()} == {"und"}


def test_rare_languages_keep_a_prototype(documents):
    rare = [f"x{i}" for i in range(8)]
    table = documents([(i, "the thing", "en", None) for i in range(100)] + [(100 + i, f"text {name}", name, None) for i, name in enumerate(rare)])
    assert language.learn(table, most=10).languages == ["en", *rare]


def test_quality_ranks_held_out_texts(documents):
    good, bad = "Plain words make a readable line, as here. ", "BUY!!! $$$ NOW ### "
    table = documents([(good, bad)[i % 2] * (i + 1) for i in range(60)] + [None, ""])
    measured = table.select("doc_id", quality.with_statistics(F.col("text")).alias("stats"), ((F.col("doc_id") + 1) % 2).alias("label"))
    model = quality.learn(measured.filter("doc_id < 40"))
    scores = {r[0]: r[1] for r in measured.select("doc_id", model.score(F.col("stats"))).collect()}
    assert min(scores[i] for i in range(40, 60, 2)) > max(scores[i] for i in range(41, 60, 2))
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 62
    assert quality.rising([1, 0, 2], [1, 1, 1]).tolist() == [0.5, 0.5, 2]
    assert quality.learn(measured.limit(0)).score is not None


def test_token_files_give_back_every_document(documents, scratch_dir):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    expected, start = Tokenizer.from_file(path), 0
    files = token_files.write_tokens(documents(ODD), open(path).read(), f"file://{scratch_dir}/tokens")
    rows = sorted(token_files.read_documents(files).collect())
    assert len(rows) == len(ODD)
    for row, text in zip(rows, ODD):
        ids = [*expected.encode(text or "", add_special_tokens=False).ids, token_files.END]
        raw = b"".join(i.to_bytes(4, "little") for i in ids)
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(raw))
        start += len(ids)


def test_fingerprints_follow_similarity(documents):
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words), " ".join(words), " ".join(words[200:] + [f"v{i}" for i in range(200)]), None, "", "one"]
    rows = {r["doc_id"]: r for r in fingerprints.edited_likeness(documents(texts)).collect()}
    assert len(rows) == len(texts) and rows[0]["fingerprint"] == rows[1]["fingerprint"]
    assert rows[0]["near_next"] == 1 and rows[1]["near_next"] == pytest.approx(1 / 3, abs=0.15)
    assert rows[3]["near_next"] == 1 and rows[5]["near_next"] == 0
    assert rows[5]["edited_sha256"] == hashlib.sha256(b"onw").hexdigest()


def test_fingerprints_weigh_repeated_words(documents):
    def text(shared, own, name):
        return " ".join(["often"] * shared + [f"{name}{i}" for i in range(own)])

    def counts(name, factor):
        return " ".join(f"w{i}" for i in range(60) for _ in range(1 + (i * factor) % 17)) + f" {name}"

    pairs = [(text(1000, 10, "a"), text(1000, 10, "b")), (text(300, 300, "a"), text(900, 300, "b"))]
    pairs += [(counts(f"a{k}", k), counts(f"b{k}", k + 3)) for k in range(1, 13)]
    table = documents([(i, one, other, None) for i, (one, other) in enumerate(pairs)])
    table = fingerprints.with_fingerprint(fingerprints.with_fingerprint(table, "text", "one"), "lang", "other")
    found = [r[0] for r in table.orderBy("doc_id").select(fingerprints.likeness("one", "other")).collect()]
    exact = []
    for one, other in pairs:
        a, b = Counter(one.split()), Counter(other.split())
        exact.append((a & b).total() / (a | b).total())
    assert exact[0] == pytest.approx(0.98, abs=0.001) and found == pytest.approx(exact, abs=0.15)
    assert sum(found) / len(found) == pytest.approx(sum(exact) / len(exact), abs=0.03)


def test_page_text_leaves_boilerplate_out():
    page = ("<html><head><title>T</title><script>'</p>'</script></head><body><nav><a href=x>Home</a></nav><div class='cookie-notice'>We use cookies"
            "</div><article><h1>A &amp; B</h1><p>First  line<br>goes on.<p>No.</article><div id=comments><p>I liked this text very much indeed."
            "</p></div><footer>(c)</footer>")
    assert html_text.main_text(page) == "A & B\n\nFirst line goes on.\n\nNo."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<nav>x</nav>") == ""


PROSE = "The mill stands by the river and has ground the valley's corn for two hundred years, as its owners like to tell."
STORY = f"<h1>The old mill by the river</h1><p>{PROSE}</p><p>{PROSE}</p><h2>Today</h2><p>{PROSE}</p>"
BESIDE = ("<nav><a href=x>Home</a></nav>", "<div class=sidebar><p>Read our other stories too.</p></div><div id=comments><p>I liked this text very much indeed.</p>"
          f"<p>{PROSE}</p></div><footer>(c)</footer>")


@pytest.mark.parametrize("start, end", [
    ("<body class='has-sidebar'>", "</body>"), ("<html class='no-cookies'><head><body id=header>", ""), ("<div class='content ad-free'>", "</div>"),
    ("<article class='post comments-open'>", "</article>"), ("<form id=page>", "</form>"), ("<div class='has-sidebar'><article>", "</article></div>"),
    ("<div class='with-banner'><div class='content ad-free'>", "</div></div>"), ("<main class='has-sidebar'><div class='no-ads'>", "</div></main>"),
    ("<div class='widget'><main>", "</main></div>"), ("<main><article class='share-on'>", "</article></main>")])
def test_page_text_survives_hints_around_it(start, end):
    expected = "\n\n".join(["The old mill by the river", PROSE, PROSE, "Today", PROSE])
    before, after = BESIDE
    assert html_text.main_text(f"{start}{STORY}{end}") == expected
    assert html_text.main_text(f"{start}{before}{STORY}{after}{end}") == expected
    if "<body" not in start:
        assert html_text.main_text(f"{before}{start}{STORY}{end}{after}") == expected


def test_cut_is_the_cheapest_labelling():
    import itertools
    import random

    draw = random.Random(4)
    for _ in range(200):
        n = draw.randint(1, 7)
        own = [draw.uniform(-2, 2) for _ in range(n)]
        edges = [(a, b, draw.uniform(0, 2)) for a, b in itertools.combinations(range(n), 2) if draw.random() < 0.5]
        cost = lambda s: sum(abs(c) for c, x in zip(own, s) if (c > 0) != x) + sum(c for a, b, c in edges if s[a] != s[b])
        assert cost(html_text.minimum_cut(own, edges)) == pytest.approx(min(map(cost, itertools.product((True, False), repeat=n))))


def test_license_phrases_and_templates(documents):
    texts = ["Released under the MIT License. " + "word " * 500, "CC-BY, cc by; CC BY 4.0", "word " * 30 + "Licensed, under the Apache License Version 2",
             None, "", "the license was under the table", "GNU General Public  License"]
    table = documents(texts)
    scan = licenses.scan(F.col("text"), licenses.word_frequencies(table.select("text")))
    rows = [r[0] for r in table.orderBy("doc_id").select(scan).collect()]
    assert [r["labels"] for r in rows] == ["mit", "cc-by", "apache", "", "", "", "gpl"]
    assert (rows[1]["n_base"], rows[1]["first_word"], rows[1]["last_word"], rows[1]["n_words"]) == (3, 0, 4, 8)
    assert rows[3]["first_word"] is None and rows[3]["n_words"] == 0 and rows[0]["base_labels"] == ""
