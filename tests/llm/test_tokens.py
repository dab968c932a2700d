"""Token ids, decoding and token files against the tokenizers library; code lengths against a plain Huffman tree."""

import heapq
import os

import numpy as np
import pytest
from corpus import SCHEMA, rows
from tokenizers import Tokenizer

from paddock.llm.bpe import encode_documents, merge_one, merge_pieces, merges_of
from paddock.llm.huffman import Code, code_lengths, read_token_files, write_token_files
from paddock.llm.tables import shared_folder
from paddock.llm.tokens import tokenizer_file

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["aaaa AAAA aaaaaaa", "<|endoftext|>x<|startoftext|> y", "é ½ ﬁ 漢字かな 🎉🎉 don't we'll 'S", "x\x1cy z", "!!!??! %%% 4871"]


@pytest.fixture(scope="module")
def docs(spark):
    more = [(1000 + i, t, None, None, None, None) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows() + more, SCHEMA).repartition(3)


def test_ids_and_decoding(docs):
    library = Tokenizer.from_file(PATH)
    got = encode_documents(docs, PATH).collect()
    assert len(got) == docs.count()
    for r in got:
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_merging_in_rank_order_equals_piece_by_piece():
    table = merges_of(tokenizer_file(PATH))
    pieces = ["banana", "aaaaaaa", "thethethe", "inging", "x", "mississippi", "anan"]
    assert merge_pieces(pieces, table) == [merge_one(p, table) for p in pieces]


def test_token_files(spark, docs):
    library, folder = Tokenizer.from_file(PATH), shared_folder(spark)
    write_token_files(docs, PATH, folder)
    got = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    texts = sorted(((r.doc_id, r.text) for r in docs.collect()), key=lambda r: (r[0], r[1] or ""))
    assert [r.doc_id for r in got] == [i for i, _ in texts]
    start = 0
    for r, (_, text) in zip(got, texts, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_token_files_of_no_documents(spark, docs):
    folder = shared_folder(spark)
    write_token_files(docs.limit(0), PATH, folder)
    assert read_token_files(spark, folder).count() == 0


def test_code_lengths_are_optimal_and_limited():
    counts = np.array([0, 1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89])
    heap = [(int(c), n, 0) for n, c in enumerate(counts) if c]
    heapq.heapify(heap)
    total = 0
    while len(heap) > 1:
        a, b = heapq.heappop(heap), heapq.heappop(heap)
        total += a[0] + b[0]
        heapq.heappush(heap, (a[0] + b[0], a[1], 0))
    assert int((code_lengths(counts, 16) * counts).sum()) == total
    short = code_lengths(counts, 5).astype(float)
    assert short.max() == 5 and (0.5 ** short[1:]).sum() <= 1 and short[0] == 0


def test_blocks_decode_alone():
    ids = np.random.default_rng(3).zipf(1.3, 5000) % 700
    code = Code(code_lengths(np.bincount(ids)))
    stream, offsets = code.encode(ids)
    assert code.decode(stream, offsets, len(ids)).tolist() == ids.tolist()
    assert code.decode(stream, offsets[2:3], 1024).tolist() == ids[2048:3072].tolist()
