import random
import re

from clickpath.llm.benchmark_leaks import benchmark_leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(docs, items, window=10):
    """Every window of every item held against every place of every document."""
    owners = {}
    for item, text in items:
        found = words(text)
        n = min(window, len(found))
        for i in range(len(found) - n + 1 if n else 0):
            owners.setdefault(tuple(found[i:i + n]), set()).add(item)
    out = []
    for doc, text in docs:
        found, hit, leaked = words(text), set(), set()
        for n in {len(w) for w in owners}:
            for i in range(len(found) - n + 1):
                if (w := tuple(found[i:i + n])) in owners:
                    hit.update(range(i, i + n))
                    leaked |= owners[w]
        out.append((doc, len(found), len(hit), sorted(str(i) for i in leaked if i is not None)))
    return sorted(out, key=repr)


def made_up():
    """Made-up items and documents that quote them whole, in part, at either end, with other case and signs, and many times."""
    rng = random.Random(4)
    some = lambda n, v=60: [rng.choice("abcdéf中9") + str(rng.randrange(v)) for _ in range(n)]
    items = [(i, " ".join(some(rng.choice([12, 30, 80])))) for i in range(30)]
    items += [(30, "Tiny"), (31, "three short words"), (32, "six words are not quite enough"), (33, None), (34, " -- "), (None, " ".join(some(20))),
              (35, items[0][1]), (36, "same " * 14), (0, " ".join(some(15)))]
    docs = [(i, " ".join(some(rng.choice([0, 3, 9, 10, 60, 300])))) for i in range(60)]
    for i in range(60, 320):
        quoted = words(items[rng.randrange(len(items))][1])
        a = rng.randrange(max(1, len(quoted) - 5))
        part = quoted[a:a + rng.choice([5, 9, 10, 11, 40])]
        docs.append((i, (", ".join(some(rng.randrange(9)) + part + some(rng.randrange(9)))).upper()))
    docs += [(400, None), (401, ""), (402, "a Tiny-thing"), (403, "THREE short  words"), (404, "same " * 40), (405, " ".join(some(40_000, 3000) + words(items[3][1]))),
             (None, items[1][1]), (None, items[1][1]), (60, items[2][1]), (60, docs[60][1])]
    return docs, items


def rows_of(found):
    return sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.collect()), key=repr)


def test_equals_comparing_all(spark):
    docs, items = made_up()
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS key", "2 AS places", "3 AS size").repartition(6)
    benchmark = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 AS item", "2 AS length").repartition(3)
    found = rows_of(benchmark_leaks(table, benchmark))
    assert found == by_hand(docs, items)
    assert sum(1 for r in found if r[2]) > 50
    assert rows_of(benchmark_leaks(table, benchmark, window=4)) == by_hand(docs, items, 4)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert rows_of(benchmark_leaks(docs, items)) == [(1, 2, 0, [])]
    assert benchmark_leaks(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0
