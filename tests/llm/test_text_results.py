"""Results that must not depend on neighbours, odd letters, broken pages or the names of other columns; all texts are made up."""

import random
import time

import pytest
from pyspark.sql import functions as F
from steelyard.llm import html_text, quality, token_files
from steelyard.llm.common import tokenizer_file


def test_statistics_of_a_text_do_not_depend_on_its_neighbours():
    texts = ["a b", "b c d", "", "d d", "d"]
    together = quality.statistics(texts)
    for text, row in zip(texts, together):
        assert row.tolist() == quality.statistics([text])[0].tolist()


def test_token_ids_equal_the_library():
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    expected, encoder = Tokenizer.from_file(path), token_files.word_tokenizer(open(path, encoding="utf-8").read())
    draw = random.Random(6)
    parts = ["İSTANBUL BELEDİYESİ", "İ", "ANKARA", "ß", "É", "ǅ", "it's", "12", "3", " ", "  ", "\n", ".", ",", "-", "!?", "<|endoftext|>", "漢字", "́", "\x01", "$"]
    texts = ["İSTANBUL BELEDİYESİ, ANKARA.", *("".join(draw.choices(parts, k=draw.randint(0, 15))) for _ in range(3000))]
    for _ in range(2):  # the second time from what the encoder remembers
        for text, ids in zip(texts, encoder.encode(texts)):
            assert ids.tolist() == [*expected.encode(text, add_special_tokens=False).ids, token_files.END], text


@pytest.mark.parametrize("page, text", [
    ("<nav><a href=/>Home</a></nav><div><h1>Opening hours</h1><p>Monday to Friday</p><p>9 to 5</p></div><footer>(c) us</footer>", "Opening hours\n\nMonday to Friday\n\n9 to 5"),
    ("<table><tr><td>Ann</td><td>12</td></tr><tr><td>Bob</td><td>9</td></tr></table>", "Ann\n\n12\n\nBob\n\n9"),
    ("<div><p>Short text.</p></div><div class=reader-feedback><p>I liked it.</p></div>", "Short text."),
    ("<p>Tom's <b title='x>y'>big</b> shop</p>", "Tom's big shop"), ("<p>a <b title='x>big</b> shop</p>", "a big shop")])
def test_short_and_broken_pages(page, text):
    assert html_text.main_text(page) == text


@pytest.mark.parametrize("page", ["<b '" * 250_000, "<p \"" * 250_000, "<!" * 300_000, "<div>" * 40_000 + "</p>" * 40_000, "<p>Two words here now</p>" * 8_000,
                                  "<p>one two three four five six</p><p>one</p>" * 4_000])
def test_long_odd_pages_take_linear_time(page):
    start = time.process_time()
    html_text.main_text(page)
    assert time.process_time() - start < 10


def test_pages_as_a_table(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "<p>A short page"), (3, "<p>A short page")], "page_id long, html string")
    assert sorted(r[0] for r in rows.select(html_text.extract(F.col("html"))).collect()) == ["", "", "A short page", "A short page"]
    assert rows.limit(0).select(html_text.extract(F.col("html"))).collect() == []
