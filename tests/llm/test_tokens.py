import os
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from qualiflow.llm.packing import hilbert_keys, pack
from qualiflow.llm.sequence_files import open_shard, read_documents, write_sequences
from qualiflow.llm.textarrays import byte_arrays
from qualiflow.llm.tokens import PieceEncoder

from .corpus import SCHEMA, rows, same


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def expected(path):
    """Ids of each row's text by the library itself, one text at a time."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return [(r[0], tokenizer.encode(r[1] or "", add_special_tokens=False).ids) for r in rows()]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_pieces_encode_like_whole_texts(path):
    encoder = PieceEncoder(path)
    texts = ["a  b\n\n c ", "\n", "\n\nx y", "it's    b", "　 x  y", "", "日本 語 x", "a\x1c b", "\t", "  q"]
    ids, at = encoder.encode(*byte_arrays(pa.array(texts)))
    for i, text in enumerate(texts):
        assert ids[at[i] : at[i + 1]].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_remembered_pieces_take_little_memory(path):
    texts = [" ".join(f"w{i}" for i in range(start, 100_000, 2)) for start in (0, 1)]
    texts.append(" ".join(texts))
    PieceEncoder(path).encode(*byte_arrays(pa.array(texts)))  # fills what all encoders share
    encoder = PieceEncoder(path)
    tracemalloc.start()
    for text in texts:
        ids, _ = encoder.encode(*byte_arrays(pa.array([text])))
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    del ids
    taken = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert taken < 75 * 100_000


def test_hilbert_neighbours_differ_by_one_step():
    side = 8
    cells = np.stack(np.meshgrid(*[np.arange(side)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = hilbert_keys((cells + 0.5) / side * 2 - 1, bits=3)
    assert sorted(keys) == list(range(side**3))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packed_pieces_hold_every_id_once(spark, path, expected):
    pieces = pack(spark.createDataFrame(rows(), SCHEMA).repartition(3), path, length=64, end_id=0).toPandas()
    whole = {}
    for p in pieces.sort_values("start").itertuples():
        whole.setdefault((p.doc_id, p.doc_tokens), []).append(np.frombuffer(p.ids, "<u4").tolist())
    assert sum(len(ids) + 1 for _, ids in expected) == pieces.length.sum()
    for doc_id, ids in expected:
        if [i for i, _ in expected].count(doc_id) == 1:
            assert sum(whole[(doc_id, len(ids) + 1)], []) == ids + [0]
    sizes = pieces.groupby("sequence_id").length.sum()
    assert all(n == 64 or n & (n - 1) == 0 for n in sizes)
    placed = pieces.sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id").length.cumsum() - placed.length == placed.offset).all()


def test_sequence_files_round_trip(spark, path, expected, scratch):
    docs = spark.createDataFrame(rows(), SCHEMA)
    shards = write_sequences(docs, scratch + "/files", path, length=128, end_id=2)
    found = read_documents(spark, scratch + "/files", shards).toPandas().sort_values("start")
    want = [(i, len(ids) + 1, crc(ids + [2])) for i, ids in expected]
    got = [(None if i != i else int(i), int(n), int(c)) for i, n, c in zip(found.doc_id, found.n_tokens, found.ids_crc32)]
    assert same(want, got)
    assert (found.n_tokens.cumsum() - found.n_tokens == found.start).all()
    assert found.doc_id.dropna().is_monotonic_increasing
    sequences, _ = open_shard(scratch + "/files", shards.first()["shard"])
    assert sequences.get_batch(0).column("ids").type.list_size == 128


def test_no_documents(spark, path, scratch):
    none = spark.createDataFrame([], SCHEMA)
    assert pack(none, path).count() == 0
    assert read_documents(spark, scratch + "/none", write_sequences(none, scratch + "/none", path)).count() == 0
