import gzip
import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from qualiflow.llm.mixing import mix_sources, mixed_documents, word_count
from qualiflow.llm.quality import judge_quality
from qualiflow.llm.warc import read_archives, write_archives

from .corpus import SCHEMA, prose, rows, same

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_counts_equal_plain_python(spark):
    found = judge_quality(spark.createDataFrame(rows(), SCHEMA)).collect()
    got = [(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in found]
    want = [(r[0], *(c := counts(r[1])), c[0] < 10 or 100 * c[4] > 20 * c[0]) for r in rows()]
    assert same(got, want)
    assert judge_quality(spark.createDataFrame([], SCHEMA)).count() == 0


def test_quality_rejects_outliers_only(spark):
    # Made-up junk: words among symbols.
    good = [(i, prose(i, 40 + i), "en", f"s{i % 2}") for i in range(300)]
    junk = [(1000 + i, " | ".join(prose(i, 80).split()), "en", "s1") for i in range(30)]
    found = judge_quality(spark.createDataFrame(good + junk, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in found.where("NOT kept").collect()} == {i for i, *_ in junk}


def test_quality_measures_small_groups_by_their_language(spark):
    # Made-up languages: one with short words, two with very long ones, and junk among small sources.
    def long_words(i):
        return prose(i, 240).replace(" ", "").replace("\n", " ") + " " + " ".join(prose(i + k, 8).replace(" ", "") for k in range(12))

    data = [(i, prose(i, 60 + i % 90), "en", f"s{i % 40}") for i in range(400)]
    data += [(1000 + i, long_words(i), "zh", f"s{i % 12}") for i in range(60)]
    data += [(2000 + i, long_words(500 + i), "th", "s1") for i in range(5)]
    junk = [(3000 + i, " | ".join(prose(i, 80).split()), "en", f"s{i}") for i in range(20)]
    found = judge_quality(spark.createDataFrame(data + junk, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in found if not r.kept} == {i for i, *_ in junk}
    assert {r.doc_id for r in found if r.distance is None} == set(range(2000, 2005))


def targets(sizes):
    """Shares by weight, held at three times a source's size, found by repeated sharing."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full = set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        share = {s: 3 * sizes[s] if s in full else rest * weight[s] / sum(weight[x] for x in order if x not in full) for s in order}
        over = {s for s in order if share[s] > 3 * sizes[s]}
        if not over:
            return share
        full |= over


@pytest.mark.parametrize("small", [1, 400])
def test_mix_meets_the_targets(spark, small):
    data = rows() + [(5000 + i, prose(i, small), "en", f"tiny{i}", None) for i in range(6)]
    docs = spark.createDataFrame(data, SCHEMA)
    found = mix_sources(docs).toPandas()
    sizes = Counter()
    for r in data:
        sizes[r[3]] += len(WORD.findall(r[1] or ""))
    for source, want in targets(sizes).items():
        own = found[found.source.isna() if source is None else found.source == source]
        assert (own.source_size == sizes[source]).all() and abs(own.target.iloc[0] - want) < 1e-6 * want + 1e-6
        assert abs(own.taken.sum() - want) <= 1
    assert (found.taken <= 3 * found["size"]).all() and len(found) == len(data)
    assert found.position.dropna().between(0, 1).all()
    again = mix_sources(docs.repartition(5)).toPandas()
    assert same(found.drop(columns="position").values.tolist(), again.drop(columns="position").values.tolist())
    assert mix_sources(docs.limit(0)).count() == 0


def test_mixed_documents_hold_the_words_taken(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    out = mixed_documents(docs)
    assert out.columns == docs.columns
    assert out.agg(F.sum(word_count(out["text"]))).first()[0] == mix_sources(docs).agg(F.sum("taken")).first()[0]
    # Repeated rows are taken as often as planned, not once for each other.
    assert out.where("doc_id = 8").count() <= 3 * 3
    clashing = docs.selectExpr("doc_id", "text", "source", "1 AS position", "2 AS target", "3 AS taken", "4 AS size")
    assert mixed_documents(clashing).columns == clashing.columns and mixed_documents(docs.limit(0)).count() == 0


def _demand(share, first, last):
    """By bisection, when a weight that moves from first to last has met a share of its sum."""
    low, high = 0.0, 1.0
    for _ in range(60):
        t = (low + high) / 2
        low, high = (t, high) if (first * t + (last - first) * t * t / 2) / ((first + last) / 2) < share else (low, t)
    return low


def test_documents_stand_where_their_schedule_puts_them(spark):
    # Three made-up sources of equal documents; the smallest is taken several times.
    data = [(i, f"w{i} " * 10, "a" if i < 10 else "b" if i < 60 else "c") for i in range(400)]
    docs = spark.createDataFrame(data, "doc_id long, text string, source string")
    plan = {r.doc_id: r for r in mix_sources(docs).collect()}
    schedules = {"a": (1.5, 0.5), "b": (1.0, 1.0), "c": (0.5, 1.5)}
    for source, (first, last) in schedules.items():
        own = sorted((r for r in plan.values() if r.source == source and r.taken), key=lambda r: r.position)
        for k, r in enumerate(own):
            assert abs(r.position - _demand(k * 10 / round(r.target), first, last)) < 1e-9
    order = [r.doc_id for r in mixed_documents(docs).collect()]
    share = [i / len(order) for i, d in enumerate(order) if d < 10]
    rounds = [_demand(k / 30, 1.5, 0.5) for k in range(30)]
    assert len(share) == 30 and len(set(order[int(x * len(order))] for x in share[:10])) == 10
    # Positions count words of all sources, so places in the run follow them only nearly.
    assert max(abs(x - y) for x, y in zip(share, rounds)) < 0.15


def pages():
    # Made-up pages: shared and short payloads, nulls, line breaks and a repeated row.
    shared, odd = "<p>" + prose(1, 400), "<p>é\r\n\r\nWARC/1.1\r\n"
    data = [(i, f"http://h{i}/", f"<html>{prose(i, 50 * i)}", "x") for i in range(40)]
    data += [(50, "http://a b/", shared, "x"), (51, None, shared, "x"), (70, "u", shared, None), (71, "u", odd, None), (72, "u", odd, None)]
    return data + [(80, "u", None, None), (81, "u", "", None), data[4], (None, "u", shared, None), (-5, "u", "x", None)]


def test_archives_round_trip(spark, scratch):
    docs = spark.createDataFrame(pages(), "page_id long, url string, html string, size string")
    manifest = write_archives(docs, scratch + "/a", file_bytes=4000)
    found = read_archives(spark, scratch + "/a").collect()
    largest = {}
    for i, _, html, _ in pages():
        if len((html or "").encode()) >= 1000:
            largest[html] = max(largest.get(html, -9), -9 if i is None else i)
    want = []
    for i, _, html, _ in pages():
        data = (html or "").encode()
        to = largest.get(html, i)
        want.append((i, len(data), hashlib.sha1(data).hexdigest(), "response" if to == i else "revisit", None if to == i else to))
    assert same([(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found], want)
    assert {bytes(r.payload).decode() for r in found if r.payload is not None} == {h or "" for _, _, h, _ in pages()}
    assert manifest.count() > 3 and manifest.agg(F.sum("n_records")).first()[0] == len(pages())


def test_archives_do_not_depend_on_partitions(spark, scratch):
    docs = spark.createDataFrame(pages(), "page_id long, url string, html string, size string")
    files = []
    for k in (1, 6):
        manifest = write_archives(docs.repartition(k), f"{scratch}/{k}", file_bytes=9000)
        files.append({r.file: gzip.open(f"{scratch}/{k}/{r.file}").read() for r in manifest.collect()})
    assert files[0] == files[1]


def test_no_pages(spark, scratch):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    write_archives(none, scratch + "/none")
    assert read_archives(spark, scratch + "/none").count() == 0
