"""Personal data: patterns against plain regular expressions, learned spans on held-out texts."""

import os
import re

import numpy as np
import pytest

from qualiflow.llm.private_spans import KINDS, Field, Words, find_private, label_shares, passes_luhn, pattern_spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _plain_spans(text):
    fits = {
        "email": lambda x: True,
        "ip": lambda x: all(int(p) <= 255 for p in x.split(".")),
        "card": lambda x: 12 <= sum(c.isdigit() for c in x) <= 19 and _luhn([int(c) for c in x if c.isdigit()]),
        "phone": lambda x: 9 <= sum(c.isdigit() for c in x) <= 15,
    }
    return sorted((m.start(), KINDS.index(k), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text) if fits[k](m.group()))


def _luhn(digits):
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_patterns_find_what_plain_ones_find(spark, data_root):
    rng = np.random.default_rng(2)
    # Strings made up for the test from the characters that matter to the patterns.
    texts = ["".join(rng.choice(list("0123456789.@+-() ab_\n"), 60)) for _ in range(3000)]
    texts += ["a@b.c_d@e.f@g.h", "x@y@z.com", "1.2.3.4.5.6.7.8", "+1 (017) 555-7713", "0255.1.1.1", "é a@b.cd", "4111 1111-1111 1111", ""]
    texts += [r.text for r in spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).where("text IS NOT NULL").collect()]
    for text in texts:
        assert pattern_spans(text) == _plain_spans(text), text[:200]
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


@pytest.mark.parametrize("text", ["a" * 300_000, "1" * 300_000, "1 " * 150_000, "+" * 300_000, "+1((" * 70_000, "@" * 300_000, "a.b-" * 70_000])
def test_very_long_words_take_linear_time(text):
    pattern_spans(text)


def test_messages_agree_with_all_labellings():
    # Three words in a chain whose ends repeat each other: a loop, so messages are close, not exact.
    rng = np.random.default_rng(4)
    weights, chain, skip = rng.normal(size=(3, 5)), rng.normal(size=(5, 5)) / 3, np.eye(5) / 2
    model = Field({"a": 0, "b": 1, "c": 2}, weights, chain, skip)
    tree = Words(features=[["a"], ["b"], ["c"]], chain=[(0, 1), (1, 2)])
    loop = Words(features=tree.features, chain=tree.chain, skip=[(0, 2)])
    for words, error in ((tree, 0.01), (loop, 0.05)):
        shares = np.zeros((3, 5))
        for labels in np.ndindex(5, 5, 5):
            score = sum(weights[i, y] for i, y in enumerate(labels)) + sum(chain[labels[i], labels[j]] for i, j in words.chain)
            for i, y in enumerate(labels):
                shares[i, y] += np.exp(score + sum(skip[labels[a], labels[b]] for a, b in words.skip))
        assert np.abs(label_shares(model, words) - shares / shares.sum(axis=1, keepdims=True)).max() < error


def _rows(rng, count):
    """Texts made up for the test: a number or address among words, or harmless numbers."""

    def word():
        return "".join(rng.choice(list("abcdefghij"), rng.integers(2, 8)))

    def digits(n):
        return "".join(rng.choice(list("0123456789"), n))

    out = []
    for i in range(count):
        phone = f"({digits(3)}) 555-{digits(4)}"
        item = [f"+1 {phone}", f"{word()}.{digits(2)}@mail.example.com", f"10.{digits(2)}.7.{digits(1)}", f"version {digits(1)}.", f"in {digits(4)}"][i % 5]
        out.append((i, " ".join([*[word() for _ in range(6)], item, *[word() for _ in range(5)]]), phone))
    return out


def test_learned_spans_on_held_out_texts(spark):
    rng = np.random.default_rng(6)
    train = _rows(rng, 600)
    # Numbers without a country code, which no pattern finds, and harmless texts.
    held = [(1000 + i, f"Call {p} or write. Later: {p}.", p) for i, (_, _, p) in enumerate(_rows(rng, 50))]
    clean = [(2000 + r[0], r[1], r[2]) for r in _rows(rng, 200) if r[0] % 5 > 2]
    df = spark.createDataFrame(train + held + clean, "doc_id bigint, text string, found string")
    got = {r.doc_id: r for r in find_private(df).collect()}
    caught = sum([t[s.start : s.end] for s in got[i].added if s.kind == "phone"] == [p, p] for i, t, p in held)
    assert caught >= 45
    assert not any(got[i].found or got[i].added for i, _, _ in clean)
    assert all(len(got[i].found) == (i % 5 < 3) and not got[i].added for i, _, _ in train)


def test_odd_tables(spark):
    schema = "doc_id bigint, text string, added int"
    assert find_private(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a@b.cd", 1), (1, None, 1), (2, "", 1), (2, "", 1), (3, "no digits", None)]
    got = find_private(spark.createDataFrame(rows, schema)).collect()
    assert len(got) == 5 and [r.found[0].kind for r in got if r.doc_id is None] == ["email"]
