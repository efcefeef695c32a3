import numpy as np

import rows as made
from clickpath.llm.passage_dedup import anchors, dedup_passages, sliding_min
from clickpath.llm.word_hashes import run_hashes


def by_hand(rows, window):
    first = {}
    split = [(r.doc_id, (r.text or "").encode().split()) for r in rows]
    for doc, words in split:
        for i in range(len(words) - window + 1 if doc is not None else 0):
            key = tuple(words[i:i + window])
            first[key] = min(doc, first.get(key, doc))
    out = []
    for doc, words in split:
        gone = set()
        for i in range(len(words) - window + 1 if doc is not None else 0):
            if first[tuple(words[i:i + window])] < doc:
                gone.update(range(i, i + window))
        out.append((doc, b" ".join(w for i, w in enumerate(words) if i not in gone).decode(), len(words), len(gone)))
    return sorted(out, key=str)


def test_equals_grouping_every_window(spark, odd_docs, no_docs):
    for window in (50, 7):
        got = [tuple(r) for r in dedup_passages(odd_docs, window).collect()]
        assert sorted(got, key=str) == by_hand(odd_docs.collect(), window)
    assert dedup_passages(no_docs).count() == 0


def test_full_sketch_loses_nothing(spark):
    """A passage moves between made-up documents; a tiny sketch must only let more windows through."""
    passage = " ".join(made.words(55, 99))
    docs = spark.createDataFrame([(i, f"{made.text(70, i)} {passage if i % 3 else ''} {made.text(20, 50 + i)}") for i in range(30)]
                                 + [(3, "another text with the same id")], "doc_id long, text string")
    got = [tuple(r) for r in dedup_passages(docs, cell_bits=9).collect()]
    assert sorted(got, key=str) == by_hand(docs.collect(), 50) and sum(r[3] for r in got) == 55 * 19


def test_hash_and_minimum_helpers():
    x = np.random.default_rng(5).integers(0, 2**63, 300).astype(np.uint64)
    x[200:260] = x[20:80]
    for width in (1, 2, 3, 25, 50):
        assert (sliding_min(x, width) == [x[i:i + width].min() for i in range(301 - width)]).all()
        runs = run_hashes(x, width)
        assert (runs[200:261 - width] == runs[20:81 - width]).all() and len(set(runs.tolist())) == 301 - width - (61 - width)
    assert (anchors(x, 50)[200:211] == anchors(x, 50)[20:31]).all()
