"""Packing and language-model scores, with the public tokenizer files in TOKENIZER_DIR."""

import math
import os
from itertools import combinations

import numpy as np
import pytest

from rosterloom.llm.lattice_lm import Lattice, score_documents
from rosterloom.llm.packing import assign, pack_documents

FOLDER = os.environ.get("TOKENIZER_DIR", "")
needs_files = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR isn't set")

TEXTS = [None, "", " ", "Hello, world. IT'S 42!", "naïve ÉCOLE <|endoftext|> ...", "DENİ. İ, ǅ.", "word " * 3000, "same text", "same text"]


@needs_files
def test_sequences_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    path = os.path.join(FOLDER, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = pack_documents(spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string"), path, 256).collect()
    for i, t in enumerate(TEXTS):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]
        pieces = sorted((r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in rows if r["doc_id"] == i)
        assert [x for _, p in pieces for x in p] == ids
        assert all(r["doc_tokens"] == len(ids) for r in rows if r["doc_id"] == i)
    for s in {r["sequence_id"] for r in rows}:
        size = 0
        for r in sorted((r for r in rows if r["sequence_id"] == s), key=lambda r: r["offset"]):
            assert r["offset"] == size
            size += r["length"]
        assert size <= 256 and size & (size - 1) == 0  # nothing to pad


def test_equal_documents_are_balanced():
    sequences = {}
    for _, _, n, sequence, _ in assign([32] * 16 + [64] * 8, 256):
        sequences.setdefault(sequence, []).append(n)
    assert [sorted(x) for x in sequences.values()] == [[32] * 4 + [64] * 2] * 4


def test_lattice_sums_over_all_segmentations():
    pieces = [b" ", b" a", b"a", b"b", b"ab", b"ba", b" ab"]
    logs = np.log([0.1, 0.2, 0.1, 0.2, 0.1, 0.1, 0.2])
    weight = dict(zip(pieces, np.exp(logs)))
    words = [b" a", b" ab", b" abba", b" bab"]

    def total(word):
        cuts = (c for k in range(len(word)) for c in combinations(range(1, len(word)), k))
        return sum(math.prod(weight.get(word[a:b], 0) for a, b in zip((0, *c), (*c, len(word)))) for c in cuts)

    lattice = Lattice(pieces, logs)
    assert np.exp(lattice.log_probability(words)) == pytest.approx([total(w) for w in words])
    # Every segmentation spells the word, so expected lengths add up to its own.
    assert lattice.expected(words, np.ones(4)) @ [len(p) for p in pieces] == pytest.approx(sum(map(len, words)))


@needs_files
def test_scores(spark):
    model = os.path.join(FOLDER, "piece_bpe_32k.model")
    docs = spark.createDataFrame([*enumerate(TEXTS), (99, "hello same unseen"), (100, "qzxv wkjq ppfgh")], "doc_id long, text string")
    from pyspark.sql import functions as F

    rows = {r["doc_id"]: r for r in score_documents(docs, F.col("doc_id") >= 99, model).collect()}
    train = [w for t in TEXTS for w in [*(t or "").lower().split(), None]]
    n, v = len(train), len(set(train))
    expected = sum(math.log10((train.count(w) + 1) / (n + v + 1)) for w in ["hello", "same", "unseen", None])
    assert rows[99]["base_score"] == pytest.approx(expected)
    assert (rows[99]["n_tokens"], rows[99]["n_known"], rows[99]["train_tokens"]) == (4, 2, n)
    assert rows[100]["score"] < rows[99]["score"] < rows[7]["score"] < 0
    assert rows[0]["score"] == rows[1]["score"] == rows[2]["score"]
    assert score_documents(docs.limit(0), F.lit(False), model).count() == 0
