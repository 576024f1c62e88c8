"""The document pipeline: what each stage decides, and that the training order holds."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from qualiflow.llm.staging import kept, row_places

from .corpus import prose

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def stages(spark, data_root):
    """The input and output of every stage over the small tables."""
    folder = os.path.join(data_root, "sf0.01")
    out = {"documents": spark.read.parquet(folder + "/documents.parquet")}
    docs = out["documents"]
    for name, stage in corpus_pipeline.STAGES:
        docs = out[name] = kept(stage(spark, docs, folder), "test-stage")
    return out


def test_stages_keep_columns_and_only_drop_what_they_reject(stages):
    names = list(stages)
    for before, after in zip(names[:3], names[1:4]):
        assert stages[after].columns == stages[before].columns
        lost = stages[before].count() - stages[after].count()
        assert 0 < lost < 0.5 * stages[before].count() or after == "line dedup" and lost >= 0


def test_lines_on_many_sources_are_gone(spark):
    # Documents made up for the test: one line stands on twelve sources.
    data = [(i, f"{prose(i, 40)}\nAll rights reserved\n{prose(100 + i, 40)}", "en", f"s{i}", 0) for i in range(12)]
    got = corpus_pipeline.without_boilerplate(spark, spark.createDataFrame(data, COLUMNS), "").collect()
    assert sum("All rights reserved" in r.text for r in got) == 1 and all(r.n_chars == len(r.text) for r in got)


def test_one_of_each_group_of_near_copies_stays(spark):
    long = prose(3, 300)
    data = [(9, long, "en", "a", 0), (4, long + " more", "en", "b", 0), (4, prose(8, 90), "en", "b", 0), (None, None, None, None, None)]
    got = corpus_pipeline.without_near_duplicates(spark, spark.createDataFrame(data, COLUMNS), "").collect()
    assert len(got) == 3


def test_sequences_follow_the_training_order(stages):
    mixed, packed = stages["source mixing"], stages["packing"]
    place = {}
    for r in row_places(mixed, "place").select("doc_id", "place").collect():
        place.setdefault(r.doc_id, []).append(r.place)
    count = mixed.count()
    assert sorted(p for ps in place.values() for p in ps) == list(range(count))
    heads = packed.where("start = 0").orderBy("sequence_id", "offset").select("doc_id").collect()
    ids = [r.doc_id for r in heads]
    assert len(ids) == count and not any(a == b for a, b in zip(ids, ids[1:]))
    # Documents leave their place by less than two windows.
    far = 2 * count / corpus_pipeline.LEAST_WINDOWS
    assert all(min(abs(i - p) for p in place[d]) < far for i, d in enumerate(ids))
    assert packed.agg(F.sum("length")).first()[0] == packed.where("start = 0").agg(F.sum("doc_tokens")).first()[0]
