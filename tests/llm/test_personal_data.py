"""Personal data found in made-up texts, against a plain search with Python's regular expressions."""

import random
import re

from pyspark.sql import functions as F

from steelyard.llm import personal_data

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_search(text):
    spans = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match.group())
            if {"email": True, "ip": all(int(p) <= 255 for p in match.group().split(".") if kind == "ip"),
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                spans.append((match.start(), order, match.end(), kind))
    return [(kind, start, end) for start, _, end, kind in sorted(spans)]


def found(documents, texts):
    rows = personal_data.with_spans(documents(texts)).collect()
    return [[(s["kind"], s["start"], s["end"]) for s in row["spans"]] for row in sorted(rows, key=lambda r: r["doc_id"])]


def test_spans_equal_a_plain_search(documents):
    # Made-up addresses and numbers, glued together at random.
    parts = ["jo.e@mail.example.org", "a@b", "@", "x_", "%", "4111 1111 1111 1111", "4111-1111-1111-1112", "10.0.0.255", "1.2.3.4.5.6.7.8", "300.1.1.1",
             "000010.1.1.1", "+1 (017) 555-7713", "+1", "+49 30 1234567", " ", "  ", ".", "-", "é", "😀", "\n", "7", "12", "378282246310005", "word", "0" * 25]
    draw = random.Random(3)
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(600)]
    for text, spans in zip(texts, found(documents, texts)):
        assert [s for s in spans if s[0] in PATTERNS] == plain_search(text), text


def test_odd_texts_and_many_spans(documents):
    many = "né a@b.co " * 700
    texts = [None, "", " ", "1" * 200_000, "a" * 200_000, "ab@" * 20_000, "+1 " * 20_000, many]
    spans = found(documents, texts)
    assert spans[:7] == [[]] * 7
    assert spans[7] == [("email", 10 * i + 3, 10 * i + 9) for i in range(700)]
    assert personal_data.with_spans(documents([])).collect() == []


def test_checksums_and_nearby_words_decide_about_further_kinds(documents):
    # The account numbers are the published examples of their format.
    texts = ["Pay to GB82 WEST 1234 5698 7654 32 today", "Pay to GB82 WEST 1234 5698 7654 33 today", "order 030 555 0123 shipped", "call me: 030 555 0123 today"]
    assert found(documents, texts) == [[("iban", 7, 34)], [], [], [("local_phone", 9, 21)]]


def test_columns_of_the_table_stay(documents):
    table = documents(["x a@b.co", None]).withColumn("row", F.lit(1)).withColumn("found", F.lit(2)).withColumn("a.b", F.lit(3))
    rows = personal_data.with_spans(table, into="ids").orderBy("doc_id").collect()
    assert (rows[0]["row"], rows[0]["found"], rows[0]["a.b"], rows[0]["text"]) == (1, 2, 3, "x a@b.co")
    assert [s["start"] for s in rows[0]["ids"]] == [2] and rows[1]["ids"] == []
