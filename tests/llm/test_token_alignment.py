import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from clickpath.llm.frames import stored
from clickpath.llm.token_alignment import TokenAligner, align_tokens, byte_level_alphabet, score_links

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def by_hand(texts):
    """Whole texts encoded at once, each byte labelled with its token on either side."""
    a, b = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    alphabet, found = byte_level_alphabet(), []
    for text in texts:
        whole = (" " + text).encode() if text else b""
        sides = []
        for tokens in ([(i, bytes(alphabet[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids] if text else [],
                       [(i, bytes([i - 3]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)] if text else []):
            sides.append((tokens, [k for k, (_, x) in enumerate(tokens) for _ in x]))
        if any(b"".join(x for _, x in tokens) != whole for tokens, _ in sides):
            sides = [([], []), ([], [])]
        (ta, pa), (tb, pb) = sides
        links = sorted(set(zip(pa, pb)))
        groups, i0, j0 = [], 0, 0
        for x in range(len(pa)):
            if x + 1 == len(pa) or (pa[x + 1] != pa[x] and pb[x + 1] != pb[x]):
                groups.append(",".join(str(ta[k][0]) for k in range(i0, pa[x] + 1)) + "|" + ",".join(str(tb[k][0]) for k in range(j0, pb[x] + 1)))
                i0, j0 = pa[x] + 1, pb[x] + 1
        found.append((len(ta), len(tb), groups, [(ta[i][0], tb[j][0]) for i, j in links]))
    counts = Counter(pair for f in found for pair in set(f[3]))
    most = defaultdict(int)
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    return [(n_a, n_b, len(groups), len(links), ";".join(groups), sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links))
            for n_a, n_b, groups, links in found]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of plain words, odd white space, many scripts, control bytes and strings of special tokens."""
    rng = random.Random(3)
    parts = ["the", "token", "isation", "é", "ß", "中文字", "𠀀𠀁", "🙂👍🏽", " ", "  ", "\n", "\t", "　", " ", "\x00", "\x1c", "é", "ﬁ", "½", "'s", "...", "1234",
             "<|endoftext|>", "<s>", "<unk>", "<0x41>", "สวัสดี", "שלום", "​", "\r\n", "ABC", " a", " b c", "straße"]
    made = ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randrange(1, 60))) for _ in range(250)]
    return made + [None, "", " ", "  ", "x", " x ", "▁", "one ▁two", "word " * 3000, "z" * 5000] + made[:9]


@pytest.mark.parametrize("shared_pairs", [10**6, 40, 0])
def test_equals_whole_texts_byte_by_byte(spark, texts, shared_pairs):
    rows = [(i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS pairs", "2 AS groups").repartition(4)
    found = score_links(stored(align_tokens(docs, *FILES), "test"), shared_pairs).collect()
    assert [tuple(r)[1:] for r in sorted(found)] == by_hand(texts)


def test_no_rows_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "one text"), (None, "one text")], "doc_id long, text string")
    assert [r.count_sum for r in score_links(stored(align_tokens(docs, *FILES), "test")).collect()] == [4, 4]
    assert score_links(stored(align_tokens(docs.limit(0), *FILES), "test")).count() == 0


def test_a_word_is_encoded_once_whatever_stop_follows():
    with open(FILES[0], encoding="utf-8") as definition, open(FILES[1], "rb") as model:
        aligner = TokenAligner(definition.read(), model.read())
    aligner.align(["a word, a word. a word"])
    assert set(aligner.a) == {" a", " word", ",", "."}
