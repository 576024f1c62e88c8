"""Aligned tokenizers against plain library calls and a plain search for overlaps."""

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from qualiflow.llm.queries import tokenizer_file
from qualiflow.llm.token_alignment import align_tokenizers, diagonal_splits, overlaps

BYTES, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def test_every_overlap_is_found_however_the_merge_is_cut():
    rng = np.random.default_rng(0)
    for _ in range(500):
        n = int(rng.integers(1, 30))
        a, b = (np.unique(np.append(rng.integers(1, n + 1, rng.integers(0, n + 1)), n)) for _ in range(2))
        begin_a, begin_b = np.append(0, a[:-1]), np.append(0, b[:-1])
        want = [(i, j) for i in range(len(a)) for j in range(len(b)) if max(begin_a[i], begin_b[j]) < min(a[i], b[j])]
        i, j, together = overlaps(a, b, step=int(rng.integers(1, 9)))
        assert list(zip(i.tolist(), j.tolist())) == want
        assert together.tolist() == [a[x] == b[y] for x, y in want]


def test_pieces_are_equal_work():
    a, b = np.arange(1, 1001) * 10, np.arange(1, 101) * 100
    i, j = diagonal_splits(a, b, 100)
    assert set(np.diff(i + j)) == {100} and i[-1] == 1000 and j[-1] == 100


def _plain(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    one = Tokenizer.from_file(tokenizer_file(BYTES))
    one.encode_special_tokens = True
    two = SentencePieceProcessor(model_file=tokenizer_file(PIECES))
    signs = {chr(c): b for b, c in _byte_signs().items()}
    out = []
    for text in texts:
        a = one.encode(" " + (text or ""), add_special_tokens=False).ids
        b = two.encode(text or "")
        spelt_a = [bytes(signs[c] for c in one.id_to_token(i)) for i in a]
        spelt_b = [bytes([int(two.id_to_piece(i)[3:5], 16)]) if two.is_byte(i) else two.id_to_piece(i).replace("▁", " ").encode() for i in b]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(spelt_a) != whole or b"".join(spelt_b) != whole:
            a, b, spelt_a, spelt_b = [], [], [], []
        ends_a, ends_b = (np.cumsum([len(x) for x in s]).astype(int).tolist() for s in (spelt_a, spelt_b))
        links, common = [], sorted(set(ends_a) & set(ends_b))
        j = 0
        for i, end in enumerate(ends_a):
            while j < len(b):
                links.append((a[i], b[j]))
                if ends_b[j] > end:
                    break
                j += 1
                if ends_b[j - 1] == end:
                    break
        groups, low = [], 0
        for high in common:
            inside = [[t for t, e in zip(ids, ends) if low < e <= high] for ids, ends in ((a, ends_a), (b, ends_b))]
            groups.append("|".join(",".join(map(str, x)) for x in inside))
            low = high
        out.append((len(a), len(b), len(common), links, ";".join(groups)))
    count = Counter(link for o in out for link in o[3])
    best = {}
    for (_, y), n in count.items():
        best[y] = max(n, best.get(y, 0))
    return [(n_a, n_b, g, len(ls), sum(count[x] == best[x[1]] for x in ls), sum(count[x] for x in ls), text) for n_a, n_b, g, ls, text in out]


def _byte_signs():
    """The characters by which byte-level vocabularies write bytes: printable ones stand for
    themselves, the others for code points from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    return {b: b for b in plain} | {b: 256 + i for i, b in enumerate(others)}


# Texts made up for the test: blanks of all kinds, special strings, bytes outside the vocabulary.
ODD = [None, "", " ", "  a  b ", "a\n\nb\t c", "<|endoftext|> <s>x</s> <0x41>", "a▁b", "　x ﬁ é", "a\x00b", "été 日本語 \U0001f697\U0001f697", "word " * 3000, "x" * 5000]


@pytest.mark.parametrize("block", [200, 2 << 20])
def test_equals_plain_alignment(spark, data_root, block):
    texts = ODD + [r.text for r in spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).limit(60).collect()]
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, block int, links string").repartition(3)
    got = {r[0]: tuple(r[1:]) for r in align_tokenizers(df, tokenizer_file(BYTES), tokenizer_file(PIECES), block_bytes=block, step=50).collect()}
    assert got == dict(enumerate(_plain(texts)))


def test_odd_tables(spark):
    files = tokenizer_file(BYTES), tokenizer_file(PIECES)
    schema = "doc_id bigint, text string"
    assert align_tokenizers(spark.createDataFrame([], schema), *files).count() == 0
    rows = align_tokenizers(spark.createDataFrame([(None, "one two"), (1, "one two"), (1, "one two")], schema), *files, shown={"size": F.length("groups")}).collect()
    assert len(rows) == 3 and len({tuple(r)[1:] for r in rows}) == 1 and rows[0].count_sum == 3 * rows[0].n_links
