from collections import defaultdict

from clickpath.llm.line_dedup import dedup_lines

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_hand(rows):
    key = lambda line: line.strip(SPACE).translate(LOWER)
    holders = defaultdict(set)
    for r in rows:
        for line in (r.text or "").split("\n"):
            if r.doc_id is not None:
                holders[key(line)].add(r.doc_id)
    out = []
    for r in rows:
        lines = (r.text or "").split("\n")
        kept = [x for x in lines if r.doc_id is None or len(key(x)) < 10 or len(holders[key(x)]) < 2
                or min(holders[key(x)]) == r.doc_id]
        out.append((r.doc_id, None if r.text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def test_equals_a_plain_rewrite(odd_docs):
    found = dedup_lines(odd_docs, report_col="lines").collect()
    got = [(r.doc_id, r.text, r.lines.n_lines, r.lines.n_dropped) for r in found]
    assert sorted(got, key=str) == sorted(by_hand(odd_docs.collect()), key=str)


def test_hand_worked_rows(spark):
    docs = spark.createDataFrame([(5, "Shared  LINE\nown\nShared line 2"), (7, " shared  line\t\nshort\nshared line 2\n"),
                                  (9, "short\nSHARED LINE 2")], "doc_id long, text string")
    assert dict(dedup_lines(docs).select("doc_id", "text").collect()) == \
        {5: "Shared  LINE\nown\nShared line 2", 7: "short\n", 9: "short"}


def test_keeps_columns_and_takes_empty_tables(odd_docs, no_docs):
    assert dedup_lines(odd_docs).columns == odd_docs.columns
    assert dedup_lines(no_docs).count() == 0
