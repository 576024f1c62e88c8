"""Ready-made corpus jobs: the columns of each and what they hold on the smallest tables."""

import hashlib
import os

from qualiflow.llm import queries as q
from qualiflow.llm.private_spans import KINDS, pattern_spans


def test_private_spans_are_written_in_order(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = {r.doc_id: r for r in q.private_spans(spark, folder).collect()}
    texts = spark.read.parquet(folder + "/documents.parquet").collect()
    assert len(got) == len(texts)
    for r in texts:
        found = pattern_spans(r.text or "")
        row, written = got[r.doc_id], ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in found)
        assert [row[f"n_{k}"] for k in KINDS] == [sum(KINDS[f[1]] == k for f in found) for k in KINDS]
        assert row.base_sha256 == hashlib.sha256(written.encode()).hexdigest()
        assert set(written.split(",")) <= set(row.spans.split(","))


def test_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    aligned = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert q.tokenizer_alignment(spark, folder).columns == aligned
    whitened = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert q.embedding_whitening(spark, folder).columns == whitened
