"""Phrases found in made-up texts, against a count of all runs of words."""

import random
import re
from collections import Counter

import pytest

from steelyard.llm import collocations


def by_counting(rows, least, top):
    counts, total = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found, often = {}, {run: n for run, n in counts.items() if n >= least and len(run) > 2}
    covered = {(run[0], *run[i:j]) for run, n in often.items() for i in range(1, len(run)) for j in range(i + 2, len(run) + 1)
               if j - i < len(run) - 1 and n >= counts[(run[0], *run[i:j])]}
    for run, a in often.items():
        if run not in covered:
            lang, words = run[0], run[1:]
            sides = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
            score, k = min((1000 * a * total[lang] // (left * right), k) for k, (left, right) in enumerate(sides))
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), sides[k]))
    return {(lang, rank, p.decode(), -a, *sides, total[lang], -s) for lang, rows in found.items() for rank, (s, a, p, sides) in enumerate(sorted(rows)[:top], 1)}


@pytest.fixture(scope="module")
def texts():
    # Made-up sentences of few words, so that many runs repeat.
    draw = random.Random(8)
    words = ["steel", "Beam", "BEAM", "of", "the", "é", "É", "x y", "a_b", "12", "😀"]
    marks = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", " ! "]
    rows = [("".join(w + draw.choice(marks) for w in draw.choices(words, k=draw.randint(0, 60))), draw.choice(["en", "de", None])) for _ in range(150)]
    return rows + [rows[0]] * 4 + [(None, "en"), ("", "fr"), (" . ", None), ("steel beam " * 3000, "en"), ("w", "en")]


@pytest.mark.parametrize("bits", [64, 6])
def test_phrases_equal_a_count_of_all_runs(documents, texts, bits):
    table = documents([(i % 100, text, lang, None) for i, (text, lang) in enumerate(texts)])
    found = {tuple(row) for row in collocations.collocations(table, least_count=7, top=40, bits=bits).collect()}
    assert found == by_counting(texts, 7, 40)


def test_empty_tables_and_rare_phrases(documents):
    assert collocations.collocations(documents([])).collect() == []
    assert collocations.collocations(documents(["a b c", None, ""])).collect() == []
