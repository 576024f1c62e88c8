import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from qualiflow.llm.binary_codes import linked_vectors
from qualiflow.llm.groups import group_components, spanning_links
from qualiflow.llm.line_spread import remove_spread_lines
from qualiflow.llm.minhash import near_duplicates
from qualiflow.llm.repeated_strings import remove_repeated_strings
from qualiflow.llm.sentence_spans import remove_repeated_runs
from qualiflow.llm.star_components import star_components

from .corpus import SCHEMA, prose, rows, same

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def components(n, links):
    root = list(range(n))

    def find(a):
        while root[a] != a:
            a = root[a]
        return a

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return [find(a) for a in range(n)]


def test_star_components_of_paths_and_rings(spark):
    links = [(i, i + 1) for i in range(60)] + [(100 + i, 100 + (i + 7) % 30) for i in range(30)] + [(5, 5)]
    links = [((a * 37) % 1009, (b * 37) % 1009) for a, b in links]
    want = {(a, c) for a, c in enumerate(components(1009, links)) if a != c}
    assert {tuple(r) for r in star_components(spark.createDataFrame(links, "u long, v long")).collect()} == want


def nearby(group):
    values = group.column("value").to_numpy()
    return spanning_links(group.column("id").to_numpy(), lambda i, others: np.abs(values[others] - values[i]) <= 1)


def test_large_groups_keep_every_link_between_components(spark):
    # One group has a crowd, a chain that reaches it, a second crowd and scattered rows; one is small.
    rng = np.random.default_rng(4)
    values = np.concatenate([rng.uniform(0, 1, 600), np.arange(1, 16) * 0.99 + 1, rng.uniform(500, 501, 150), rng.uniform(100, 400, 150)])
    data = [(1, int(i), float(v), 1 + int(i) % 3) for i, v in zip(rng.permutation(len(values)), values)]
    data += [(2, 2000 + i, i * 0.7, 1) for i in range(10)] + [(3, 3000, 0.0, 1)]
    links = [(a, b) for a, x in enumerate(data) for b, y in enumerate(data[:a]) if x[0] == y[0] and abs(x[2] - y[2]) <= 1]
    root = components(len(data), links)
    least = {r: min(data[i][1] for i in range(len(data)) if root[i] == r) for r in set(root)}
    want = {(x[1], least[r]) for x, r in zip(data, root) if x[1] != least[r]}
    members = spark.createDataFrame(data, "grp int, id long, value double, size int")
    found = group_components(members.drop("value"), "grp", 40, nearby, weight="size", carried=members.select("id", "value"))
    assert {tuple(r) for r in found.collect()} == want


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_equal_all_pairs(spark, percent):
    # Made-up near copies: a text with some of its words replaced.
    texts = [(i, t) for i, t, *_ in rows() if i is not None]
    for k in range(1, 30):
        words = prose(5, 300).split(" ")
        words[:: 301 // k] = ["changed"] * len(words[:: 301 // k])
        texts.append((1000 + k, " ".join(words)))
    sets = [shingles(t) for _, t in texts]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and (100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]))]
    links += [(a, b) for a in range(len(texts)) for b in range(a) if texts[a][0] == texts[b][0]]
    root = components(len(texts), links)
    least = defaultdict(lambda: 10**9)
    for (i, _), r in zip(texts, root):
        least[r] = min(least[r], i)
    want = [(i, len(s), least[r], i == least[r]) for (i, _), s, r in zip(texts, sets, root)]
    found = near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), percent)
    assert same([tuple(r) for r in found.collect()], want)


def test_near_duplicates_without_ids_or_rows(spark):
    found = near_duplicates(spark.createDataFrame(rows(), SCHEMA))
    assert found.count() == len(rows()) and found.where("doc_id IS NULL").count() == 2
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("length", [32, 100, 400])
def test_repeated_strings_equal_brute_force(spark, length):
    # Periodic texts, and passages that end at different places in each copy, are made up for the test.
    data = [(r[0], r[1]) for r in rows() if len(r[1] or "") < 50_000]
    passage = prose(8, 150)
    data += [(2000 + k, prose(500 + k, 30) + passage[k * 9 : 700 - k * 13] + prose(600 + k, 30)) for k in range(12)]
    data += [(3000, "ab" * 600), (3001, "x" * 900)]
    raw = [(i, (t or "").encode()) for i, t in data]
    seen = Counter(b[s : s + length] for _, b in raw for s in range(len(b) - length + 1))
    want = []
    for i, b in raw:
        gone = np.zeros(len(b), bool)
        for s in range(len(b) - length + 1):
            if seen[b[s : s + length]] > 1:
                gone[s : s + length] = True
        left = bytes(np.frombuffer(b, np.uint8)[~gone])
        want.append((i, len(b), int(gone.sum()), int(gone[:1].sum() + (np.diff(gone.astype(int)) == 1).sum()), left))
    found = remove_repeated_strings(spark.createDataFrame(data, "doc_id long, text string"), length)
    assert same([(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()], want)


def test_repeated_runs_keep_the_first_and_all_else(spark):
    passage = prose(1, 60)
    flat = " ".join(prose(2, 90).replace(".", "").lower().split())  # no sentence ends
    data = [(1, prose(11, 40) + passage), (2, passage + prose(12, 40)), (3, prose(13, 40)), (4, flat), (5, "start " + flat + " end"), (6, None), (7, passage.upper())]
    found = {r.doc_id: r for r in remove_repeated_runs(spark.createDataFrame(data, "doc_id long, text string")).collect()}
    assert [found[i].text for i in (1, 3, 4, 6)] == [data[0][1], data[2][1], flat, ""]
    assert found[2].text == prose(12, 40)
    assert found[7].text == "" and found[7].n_removed == found[7].n_sentences
    assert len(found[5].text.split()) < 30
    odd = remove_repeated_runs(spark.createDataFrame(rows(), SCHEMA))
    assert odd.count() == len(rows())


@pytest.mark.parametrize("sentence", [16, 1000])
def test_shared_passages_are_found_wherever_they_begin(spark, sentence):
    # Made-up passages of 51 words that start in mid-sentence, each in two documents.
    data = []
    for k in range(200):
        words = prose(k, 51).replace(".", "").lower().split()
        passage = [w + "." * (i % sentence == sentence // 2) for i, w in enumerate(words)]
        data += [(2 * k + i, " ".join(prose(1000 + 2 * k + i, 31).split()[:30] + passage + prose(5000 + 2 * k + i, 30).split())) for i in (0, 1)]
    found = {r.doc_id: r for r in remove_repeated_runs(spark.createDataFrame(data, "doc_id long, text string")).collect()}
    assert all(found[i].text == t for i, t in data if i % 2 == 0)
    left = [len(found[i].text.split()) for i, _ in data if i % 2]
    assert min(left) >= 60 and max(left) < 60 + 51 - 20


def test_spread_lines_follow_exact_site_counts(spark):
    data = [(i, f"Shared by all\nown line {i}\n  on half \nown too {i}" if i % 2 else f"Shared by all\nown line {i}", f"site{i % 12}", i) for i in range(48)]
    data += [(100, None, "site1", 0), (101, "Shared by all", None, 0), (None, "Shared by all\nlast", "site2", 0)]
    docs = spark.createDataFrame(data, "doc_id long, text string, source string, n_lines long")
    found = {r.doc_id: r for r in remove_spread_lines(docs, min_sites=7).collect()}
    assert found[0].text == data[0][1] and found[2].text == "own line 2"
    assert found[1].text == "own line 1\n  on half \nown too 1"  # six sites only
    assert found[100].text is None and found[101].text == "" and found[None].text == "last"
    assert {r.text for r in remove_spread_lines(docs, min_sites=6).where("doc_id = 3").collect()} == {"own line 3\nown too 3"}


def test_spread_lines_equal_a_plain_count(spark):
    # Made-up lines on one to twelve sites, some in repeated rows and one in a very long text.
    rng = np.random.default_rng(9)
    data = []
    for i in range(300):
        lines = [f"line {rng.integers(0, 40) ** 2 // 40}" + " " * int(rng.integers(0, 3)) for _ in range(5)]
        data.append((i // 2 if i < 20 else i, "\n".join(lines), None if i % 29 == 0 else f"site{rng.integers(0, 12) if i % 3 else 0}"))
    data.append((500, "\n".join(["line 1", *[f"own {k}" for k in range(20_000)]]), "site1"))
    sites, first = defaultdict(set), {}
    for i, text, site in data:
        for line in text.split("\n"):
            sites[line.strip()].add(site or "")
            first[line.strip()] = min(i, first.get(line.strip(), i))
    gone = {line for line, on in sites.items() if len(on) >= 11}
    lost = {i: {x for x in gone for j, t, _ in data if j == i and i > first[x] and x in map(str.strip, t.split("\n"))} for i, *_ in data}
    want = [(i, "\n".join(x for x in t.split("\n") if x.strip() not in lost[i])) for i, t, _ in data]
    schema = "doc_id long, text string, source string"
    found = remove_spread_lines(spark.createDataFrame(data, schema), min_sites=11)
    assert same([(r.doc_id, r.text) for r in found.collect()], want) and 3 < len(gone) < len([x for x in sites if x.startswith("line")])
    assert remove_spread_lines(spark.createDataFrame([], schema)).count() == 0


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_runs(none).count() == 0 and remove_repeated_strings(none).count() == 0


def test_short_sentences_are_no_passage(spark):
    data = [(i, f"{prose(i, 30)} Yes. No. Thank you all. {prose(50 + i, 30)}") for i in range(5)]
    found = remove_repeated_runs(spark.createDataFrame(data, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == dict(data)


def test_linked_vectors_with_a_large_common_mean(spark):
    # Pairs at a cosine of 0.951, all of them around one direction that makes up half of each.
    rng = np.random.default_rng(5)
    a, b = rng.normal(size=(2, 2000, 63))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    vectors = np.concatenate([a, 0.902 * a + math.sqrt(1 - 0.902**2) * b])
    vectors = np.hstack([np.ones((4000, 1)), vectors])
    found = linked_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>"))
    assert found.where("n_links > 0").count() >= 0.96 * 4000


def test_linked_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(300, 24))
    near = base[rng.integers(0, 40, 400)] + rng.normal(size=(400, 24)) * 0.12
    vectors = [v.tolist() for v in np.concatenate([base, near, near[:20], near[:20] * 3])]
    bad = [None, [], [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [float("inf")] * 24]
    data = list(enumerate(vectors + bad))
    found = {r.vec_id: r for r in linked_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    links = np.array([found[i].n_links for i in range(len(vectors))])
    assert (links <= linked.sum(axis=1)).all() and links.sum() >= 0.95 * linked.sum()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(len(vectors), len(data)))
    root = components(len(vectors), zip(*np.nonzero(linked)))
    assert np.mean([found[i].component_id == root[i] for i in range(len(vectors))]) > 0.98
    assert linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_linked_vectors_in_a_crowd_of_several_blocks(spark):
    # More near copies of one vector than a block holds, among unlike ones.
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(4400, 32))
    vectors[:2000] = vectors[0] + rng.normal(size=(2000, 32)) * 0.01
    data = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = {r.vec_id: r for r in linked_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>")).collect()}
    assert {(found[i].n_links, found[i].component_id) for i in range(2000)} == {(1999, 0)}
    assert all(found[i].n_links == 0 for i in range(2000, 4400))
