import random

import pytest

import rows as made
from clickpath.llm.similar_documents import connected, similar_groups


def by_hand(docs, size, percent):
    sets = {}
    for r in docs:
        words = [w.lower() for w in (r.text or "").encode().split()]
        grams = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
        sets.setdefault((r.doc_id, r.text), grams)
    names = {i: i for i, _ in sets}
    changed = True
    while changed:
        changed = False
        for (i, t), a in sets.items():
            for (j, u), b in sets.items():
                if a and b and 100 * len(a & b) >= percent * len(a | b) and names[i] != names[j]:
                    names[i] = names[j] = min(names[i], names[j])
                    changed = True
    return sorted({(i, len(grams), names[i]) for (i, _), grams in sets.items()})


def family(n, seed):
    """Made-up near copies of one text, with up to six words changed each."""
    rng = random.Random(seed)
    base = made.words(120, seed)
    for i in range(n):
        words = list(base)
        for _ in range(rng.randrange(7)):
            words[rng.randrange(120)] = f"n{rng.randrange(10**6)}"
        yield " ".join(words)


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_equals_comparing_all_pairs(spark, size, percent):
    """Two families larger than a region that is compared pair by pair, short texts, and unrelated ones."""
    texts = [*family(150, 1), *family(30, 2), *(made.text(60, s) for s in range(20)),
             *("a b c d e f g h i" + " j" * (i % 2) for i in range(4)), "A b", "a B", "", None, "one"]
    docs = spark.createDataFrame([(i * 7 % 1009, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert sorted(map(tuple, similar_groups(docs, size, percent).collect())) == by_hand(docs.collect(), size, percent)


def test_odd_rows(odd_docs, no_docs):
    found = {r.doc_id: r for r in similar_groups(odd_docs).collect()}
    assert found[2].component_id == 1 and found[11].component_id == 10 and found[7].component_id == 7
    assert [found[i].component_id for i in (3, 4, 5)] == [3, 4, 5] and found[3].n_shingles == 0
    assert similar_groups(odd_docs).count() == odd_docs.count() and similar_groups(no_docs).count() == 0


def test_connects_long_chains(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {r.key: r.label for r in connected(links).collect()} == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}
