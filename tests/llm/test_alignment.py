"""Token alignment against a direct computation with the two libraries."""

import os
from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from corpus import SCHEMA, rows
from paddock.llm import alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
ODD = ["<|endoftext|> and </s>", "a▁b is not spelled back", " \n\n two  gaps \t", "tail ", "　ﬁ café \U0001f600 中文", "a\0b",
       " " * 20_000 + "after a long gap", "<0x41>", "▁", " "]


def _spelled(text: str) -> tuple[list, list]:
    """Ids and bytes of both sides' tokens."""
    library = Tokenizer.from_file(FILES[0])
    library.encode_special_tokens = True
    found = library.encode(" " + text, add_special_tokens=False)
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in shown)}
    a = [(i, bytes(byte[c] for c in t)) for i, t in zip(found.ids, found.tokens, strict=True)]
    model = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    b = [(i, bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode())
         for i in model.encode(text) for p in [model.id_to_piece(i)]]
    return a, b


def _expected(texts: list) -> list[tuple]:
    linked, out = [], []
    for text in texts:
        a, b = _spelled(text) if text else ([], [])
        if not text or any(b"".join(s for _, s in side) != b" " + text.encode() for side in (a, b)):
            linked.append([])
            out.append((0, 0, 0, 0, ""))
            continue
        ends, spans = [], []
        for side in (a, b):
            at, own = 0, []
            for i, s in side:
                own.append((at, at + len(s), i))
                at += len(s)
            spans.append(own)
            ends.append({e for _, e, _ in own})
        links, start = [], 0
        for low, high, i in spans[0]:
            while spans[1][start][1] <= low:
                start += 1
            k = start
            while k < len(spans[1]) and spans[1][k][0] < high:
                links.append((i, spans[1][k][2]))
                k += 1
        cuts = sorted(ends[0] & ends[1])
        groups = [([], []) for _ in cuts]
        for side in (0, 1):
            turn = 0
            for _, high, i in spans[side]:
                while cuts[turn] < high:
                    turn += 1
                groups[turn][side].append(str(i))
        linked.append(links)
        out.append((len(a), len(b), len(cuts), len(links), ";".join("|".join(",".join(s) for s in g) for g in groups)))
    count = Counter(link for links in linked for link in links)
    best = {}
    for (_, b), n in count.items():
        best[b] = max(best.get(b, 0), n)
    return [(*o, sum(count[p] == best[p[1]] for p in links), sum(count[p] for p in links)) for o, links in zip(out, linked, strict=True)]


@pytest.fixture(scope="module")
def table():
    given = [r for r in rows(n=30) if not r[1] or len(r[1]) < 10_000]
    return given + [(1000 + i, t, None, None, "x", 7) for i, t in enumerate(ODD)]


@pytest.mark.parametrize("most", [alignment.MOST_BYTES, 200])
def test_alignment(spark, table, monkeypatch, most):
    monkeypatch.setattr(alignment, "MOST_BYTES", most)
    monkeypatch.setattr(alignment, "SLICE", 4000)
    docs = spark.createDataFrame(table, SCHEMA).repartition(4)
    got = [tuple(r) for r in alignment.align_documents(docs, *FILES).collect()]
    wanted = [(row[0], *rest) for row, rest in zip(table, _expected([r[1] for r in table]), strict=True)]
    assert sorted(got) == sorted(wanted)


def test_digests_and_empty_tables(spark, table):
    docs = spark.createDataFrame(table[-3:], SCHEMA)
    whole = {r.doc_id: r.groups for r in alignment.align_documents(docs, *FILES).collect()}
    assert {r.doc_id: r.groups for r in alignment.align_digests(docs, *FILES).collect()} == {
        i: sha256(g.encode()).hexdigest() if g else "" for i, g in whole.items()}
    assert alignment.align_documents(docs.limit(0), *FILES).count() == 0
