"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random
import re

import pytest

from steelyard.llm.similarity_join import near_duplicates


def brute_force(rows):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def swarm(seed, copies, edits):
    """Made-up texts: chains of copies, each with a few more words changed, and a passage that all share."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdefgh", k=5))
    passage, texts = [word() for _ in range(15)], []
    for _ in range(4):
        text = [word() for _ in range(60)] + passage
        for _ in range(copies):
            text = list(text)
            for _ in range(draw.randint(0, edits)):
                text[draw.randrange(60)] = word()
            texts.append(" ".join(text))
    draw.shuffle(texts)
    return texts


@pytest.mark.parametrize("limit", [1_000_000, 1500])
def test_groups_equal_brute_force(documents, limit):
    odd = [None, "", " \n\t", "One", "one", "a b c", "a  B\nc", "d", "x " * 3000, "x " * 2999, "é É", "É é"]
    texts = odd + swarm(1, 20, 2)
    found = near_duplicates(documents(texts), region_shingles=limit).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_force(list(enumerate(texts)))
    assert len(found) == len(texts)


def test_no_documents(documents):
    assert near_duplicates(documents([])).collect() == []
