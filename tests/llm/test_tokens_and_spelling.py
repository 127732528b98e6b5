"""Token counts, tokenizer alignment and spelling variants against plain Python, on texts made up for these tests."""

import os
import random
import re
from collections import Counter
from functools import lru_cache

import numpy as np
import pytest

from rosterloom.llm import token_alignment
from rosterloom.llm.spelling import count_words, group_spellings, near_words
from rosterloom.llm.token_alignment import Csr, add_link_counts, align_tokenizers, count_links
from rosterloom.llm.token_counts import count_tokens, longest_within, tokens_of

FOLDER = os.environ.get("TOKENIZER_DIR", "")
needs_files = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR isn't set")
BYTE_BPE, PIECES = (os.path.join(FOLDER, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def made_up_texts() -> list[str | None]:
    """White space of all kinds, contractions, special tokens written out, characters of one to four bytes; null, empty and long."""
    rng = random.Random(2)
    parts = ["a", "the", " ", "  ", "\n", "\r\n", "'", "'ll", "'re", "s", "é", "日本", "😀", "<|endoftext|>", "<s>", "<|", "42", ".", ";", "==",
             "\t", "　", "\x1c", "Ġ", "hello", " World", " of", "\U00031350", "\xa0", "\x00"]
    return [None, "", " ", "▁ is no space", *("".join(rng.choices(parts, k=rng.randrange(1, 12))) for _ in range(300)), "word " * 3000, "ab" * 2000]


@pytest.fixture(scope="module")
def documents(spark):
    # An extra column named like one of the results must not get in the way.
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(made_up_texts())], "doc_id long, text string, links string").repartition(3)


@needs_files
def test_every_beginning_has_its_token_count(documents):
    from tokenizers import Tokenizer

    tokenizer, texts = Tokenizer.from_file(BYTE_BPE), made_up_texts()
    found = count_tokens(documents, BYTE_BPE).select("*", tokens_of("prefix_tokens").alias("n"), tokens_of("prefix_tokens", 3).alias("n3"),
                                                     longest_within("prefix_tokens", 4).alias("cut")).collect()
    assert len(found) == len(texts)
    for r in found:
        text = texts[r["doc_id"]] or ""
        at = range(len(text) + 1) if len(text) < 200 else range(0, len(text) + 1, 1000)
        counts = {n: len(tokenizer.encode(text[:n], add_special_tokens=False).ids) for n in at}
        assert {n: r["prefix_tokens"][n] for n in at} == counts
        assert (r["n"], r["n3"]) == (r["prefix_tokens"][-1], r["prefix_tokens"][min(3, len(text))])
        assert r["cut"] == max(n for n, c in enumerate(r["prefix_tokens"]) if c <= 4)


def test_sparse_product():
    rng = np.random.default_rng(4)
    a, b = rng.integers(0, 2, (7, 9)), rng.integers(0, 2, (5, 9))
    a[3] = 0
    product = Csr.of(*np.nonzero(a), 7) @ Csr.of(*np.nonzero(b), 5).transposed(9)
    dense = np.zeros((7, 5), int)
    dense[product.rows(), product.columns] = product.values
    assert (dense == a @ b.T).all() and len(product.values) == np.count_nonzero(a @ b.T)


@lru_cache
def models():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(BYTE_BPE)
    tokenizer.encode_special_tokens = True
    return tokenizer, SentencePieceProcessor(model_file=PIECES)


def plainly_aligned(text):
    """Groups of token ids, by walking along both tokenizers' ends."""
    a, b = models()
    if not text:
        return []
    tokens, ids = a.encode(" " + text, add_special_tokens=False), b.encode(text)
    pieces = [bytes([int(p[3:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids, map(b.id_to_piece, ids))]
    if b"".join(pieces) != (" " + text).encode():
        return []
    ends_a, ends_b = np.cumsum([len(t) for t in tokens.tokens]).tolist(), np.cumsum([len(p) for p in pieces]).tolist()
    groups, start = [], 0
    for end in sorted({*ends_a} & {*ends_b}):
        groups.append(tuple([i for i, e in zip(own, ends) if start < e <= end] for own, ends in ((tokens.ids, ends_a), (ids, ends_b))))
        start = end
    return groups


def pairs_of(links):
    return list(map(tuple, np.frombuffer(links, "<u4").reshape(-1, 2).tolist()))


@needs_files
@pytest.mark.parametrize("whole_groups", [False, True])
def test_tokenizers_are_aligned(documents, whole_groups):
    texts = [t if len(t or "") < 5000 else t[:4000] for t in made_up_texts()]
    found = {r["doc_id"]: r for r in align_tokenizers(documents.selectExpr("doc_id", "substr(text, 1, 4000) AS text"), BYTE_BPE, PIECES, whole_groups).collect()}
    for i, t in enumerate(texts):
        groups, r = plainly_aligned(t), found[i]
        assert r["groups"] == ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        assert (r["n_a"], r["n_b"], r["n_groups"]) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups))
        links = [(x, y) for a, b in groups for x in a for y in b] if whole_groups else [(a[-1], b[-1]) for a, b in groups]
        assert pairs_of(r["links"]) == links
    assert found[3]["n_a"] == 0  # a written-out "▁" reads as a space


@needs_files
@pytest.mark.parametrize("frequent", [0, 5, 400_000])
def test_link_counts_are_those_of_all_texts(documents, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT", frequent)
    aligned = align_tokenizers(documents, BYTE_BPE, PIECES)
    links = {r["doc_id"]: pairs_of(r["links"]) for r in aligned.select("doc_id", "links").collect()}
    count = Counter(pair for own in links.values() for pair in own)
    best = {b: max(n for (_, other), n in count.items() if other == b) for _, b in count}
    expected = {i: (len(own), sum(count[p] == best[p[1]] for p in own), sum(count[p] for p in own)) for i, own in links.items()}
    found = add_link_counts(aligned, count_links(aligned)).collect()
    assert {r["doc_id"]: (r["n_links"], r["n_best"], r["count_sum"]) for r in found} == expected


def test_spelling_variants(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abé", k=rng.randrange(6, 9))) for _ in range(400)] + ["x" * 3000, "x" * 2999, "y" + "x" * 2999]
    counts = {w: rng.choice([5, 6, 30, 30, 160, 1000]) for w in words}

    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        return a != b and (a[k + 1:] == b[k + 1:] if len(a) == len(b) else a[k:] == b[k + 1:])

    form, expected = {}, {}
    around = {w: [v for v in counts if near(w, v)] for w in counts}
    for w, n in counts.items():
        best = min(around[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * n else None
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        expected[w] = form[w], root, n, len(around[w]), counts.get(form[w])
    assert sum(f is not None for f in form.values()) > 50 and any(form[f] for f in form.values() if f)
    table = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    assert {r["word"]: tuple(r)[1:] for r in group_spellings(table).collect()} == expected
    assert group_spellings(table.limit(0)).count() == 0


def test_the_vocabulary_is_never_broadcast(spark):
    table = spark.createDataFrame([("kitten", 50), ("kiten", 5), ("sitten", 9)], "word string, n long")
    for joined in (near_words(table), group_spellings(table)):
        assert joined.count() and "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()


def test_words_are_counted_whole(spark):
    texts = [None, "", "Straße STRASSE straße", "straße, Éclairs éclairs straße_STRAßE short", "éclairs"]
    expected = Counter(w.translate({c: c + 32 for c in range(65, 91)}) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    found = count_words(spark.createDataFrame([(t,) for t in texts], "text string"), 6, 2).collect()
    assert {r["word"]: r["n"] for r in found} == {w: n for w, n in expected.items() if n >= 2 and len(w) >= 6} == {"straße": 5, "éclairs": 2}
