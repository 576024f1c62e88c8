"""Personal data in texts: fixed patterns, and a skip-chain conditional random field.

Patterns find e-mail and IP addresses, card and phone numbers as they are usually written. The
field learns from these finds what such data look like and what stands around them, and adds
spans that the patterns miss, such as a phone number without its country code. Neighbouring
words influence each other along the text, and distant words that repeat share a link of their
own, so that loopy message passing gives an entity the same label wherever a document names it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .textarrays import slices

KINDS = ("email", "ip", "card", "phone")

#: Documents with digits or @ that the field learns from at most, and their length.
TRAINING_DOCUMENTS = 4_000
TRAINING_LENGTH = 20_000
TRAINING_STEPS = 200
#: Rounds in which messages pass along all links.
MESSAGES = 10
#: A span is added where the field is at least this sure of its kind.
SURE = 0.9

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Starting at the first digit of a run finds the same addresses, in time linear in the text.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")

# Words that hold a digit or @; only these can be personal data of the four kinds.
_WORD = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+")
_BLANKS = re.compile(r"[\x20\x09-\x0D]*+")
_BEFORE = re.compile(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*\Z")
_AFTER = re.compile(r"[^\x20\x09-\x0D]+")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1)
        if domain and start < at:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _is_ip(address: str) -> bool:
    parts = [p.lstrip("0") for p in address.split(".")]
    return all(len(p) < 4 and int(p or 0) < 256 for p in parts)


def _is_card(number: str) -> bool:
    digits = _NO_DIGIT.sub("", number)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(number: str) -> bool:
    return 9 <= len(_NO_DIGIT.sub("", number)) <= 15


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all finds of the patterns, in order; positions are code points."""
    found = [(s, 0, e) for s, e in _emails(text)]
    for kind, pattern, fits in ((1, _IP, _is_ip), (2, _CARD, _is_card), (3, _PHONE, _is_phone)):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if fits(m.group())]
    return sorted(found)


@dataclass
class Words:
    """Words that may be personal data, of any number of documents."""

    spans: list[tuple[int, int]] = field(default_factory=list)
    features: list[list[str]] = field(default_factory=list)
    labels: list[int] = field(default_factory=list)  # 0: none of the kinds
    chain: list[tuple[int, int]] = field(default_factory=list)  # neighbours in the text
    skip: list[tuple[int, int]] = field(default_factory=list)  # a word and its last repeat


def _core(text: str, start: int, end: int) -> tuple[int, int]:
    """The word without the punctuation around it."""
    while start < end and not (text[start].isalnum() or text[start] in "+("):
        start += 1
    while end > start and not (text[end - 1].isalnum() or text[end - 1] == ")"):
        end -= 1
    return start, end


def _shape(core: str) -> str:
    """Digits with the length of their runs, letters as one; long words are all alike."""
    if len(core) > 64:
        return "long"
    return re.sub(r"9+", lambda m: f"9{len(m.group())}", re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "9", core)))


def _features(core: str, before: str, after: str) -> list[str]:
    digits = _NO_DIGIT.sub("", core) if len(core) <= 64 else ""
    shape = _shape(core)
    out = ["any", "shape " + shape, "signs " + re.sub(r"9[0-9]+", "9", shape), f"digits {len(digits)}", "before " + before, "after " + after]
    if 12 <= len(digits) <= 19:
        out.append(f"check {len(digits)} {passes_luhn(digits)}")
    if shape.count(".") == 3 and core.replace(".", "").isdigit():
        out.append(f"parts {_is_ip(core)}")
    return out


def add_words(words: Words, text: str, known: Sequence[tuple[int, int, int]], bare: bool = False) -> None:
    """Append the words of a text, with the labels that ``known`` spans give them.

    ``bare`` leaves out the country codes of known phone numbers, so that the field learns
    what the rest of a number looks like alone.
    """
    last_of: dict[str, int] = {}
    end_before, at = -1, 0
    for m in _WORD.finditer(text):
        start, end = _core(text, *m.span())
        if start == end:
            continue
        while at < len(known) and known[at][2] <= start:
            at += 1
        label = known[at][1] + 1 if at < len(known) and known[at][0] < end else 0
        core = text[start:end]
        if bare and label == 4 and re.fullmatch(r"\+[0-9]{1,3}", core):
            continue
        i = len(words.spans)
        before = _BEFORE.search(text, max(0, m.start() - 40), m.start())
        after = _AFTER.match(text, _BLANKS.match(text, m.end()).end())
        context = [re.sub(r"[0-9]", "9", x.group().strip()[:20].lower()) if x else "" for x in (before, after)]
        words.spans.append((start, end))
        words.labels.append(label)
        words.features.append(_features(core, *context))
        if end_before >= 0 and _BLANKS.match(text, end_before).end() == m.start():
            words.chain.append((i - 1, i))
        end_before = m.end()
        digits = _NO_DIGIT.sub("", core)
        name = digits if len(digits) > 5 else core.lower()  # the same number, however it is written
        if name in last_of:
            words.skip.append((last_of[name], i))
        last_of[name] = i


@dataclass(frozen=True)
class Field:
    """Weights of a skip-chain conditional random field over the labels none and KINDS."""

    names: dict[str, int]
    words: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def scores(self, features: list[list[str]]) -> np.ndarray:
        out = np.zeros((len(features), len(KINDS) + 1))
        for i, own in enumerate(features):
            out[i] = self.words[[self.names[f] for f in own if f in self.names]].sum(axis=0)
        return out


def _edges(pairs: list[tuple[int, int]]) -> np.ndarray:
    return np.array(pairs, np.int64).reshape(-1, 2)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def learn(words: Words) -> Field:
    """Weights under which each known label is likely, given the word and its neighbours' labels.

    A word that looks just like parts of known spans, but lies in none, may be one that the
    patterns missed: it says nothing about the label "none" and is left out.
    """
    size = len(KINDS) + 1
    names = {f: i for i, f in enumerate(sorted({f for own in words.features for f in own}))}
    row = np.repeat(np.arange(len(words.features)), [len(f) for f in words.features])
    column = np.array([names[f] for own in words.features for f in own], np.int64)
    labels = np.array(words.labels, np.int64)
    one = np.eye(size)[labels]
    looks = [tuple(f for f in own if not f.startswith(("before ", "after "))) for own in words.features]
    taken = {look for look, label in zip(looks, words.labels, strict=True) if label}
    certain = np.array([bool(label) or look not in taken for look, label in zip(looks, words.labels, strict=True)], bool)
    chain, skip = (links[certain[links].all(axis=1)] for links in (_edges(words.chain), _edges(words.skip)))
    weights = [np.zeros((len(names), size)), np.zeros((size, size)), np.zeros((size, size))]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, TRAINING_STEPS + 1 if len(labels) else 1):
        scores = np.zeros((len(labels), size))
        np.add.at(scores, row, weights[0][column])
        for links, w in ((chain, weights[1]), (skip, weights[2])):
            np.add.at(scores, links[:, 1], w[labels[links[:, 0]]])
            np.add.at(scores, links[:, 0], w.T[labels[links[:, 1]]])
        missed = (_softmax(scores) - one) * certain[:, None] / certain.sum()
        slopes = [np.zeros_like(w) for w in weights]
        np.add.at(slopes[0], column, missed[row])
        for links, slope in ((chain, slopes[1]), (skip, slopes[2])):
            np.add.at(slope, labels[links[:, 0]], missed[links[:, 1]])
            np.add.at(slope.T, labels[links[:, 1]], missed[links[:, 0]])
        for w, slope, m, v in zip(weights, slopes, first, second, strict=True):
            slope += 1e-5 * w
            m += 0.1 * (slope - m)
            v += 0.01 * (slope**2 - v)
            w -= 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return Field(names, weights[0], weights[1], (weights[2] + weights[2].T) / 2)


def label_shares(model: Field, words: Words) -> np.ndarray:
    """How likely each label is for each word once messages have passed along all links."""
    scores = model.scores(words.features)
    chain, skip = _edges(words.chain), _edges(words.skip)
    start = np.concatenate([chain[:, 0], skip[:, 0], chain[:, 1], skip[:, 1]])
    end = np.concatenate([chain[:, 1], skip[:, 1], chain[:, 0], skip[:, 0]])
    potential = np.concatenate([np.repeat(w[None], n, axis=0) for w, n in ((model.chain, len(chain)), (model.skip, len(skip)), (model.chain.T, len(chain)), (model.skip.T, len(skip)))])
    back = np.roll(np.arange(len(start)), len(start) // 2)  # the same link, the other way
    message = np.zeros((len(start), scores.shape[1]))
    for _ in range(MESSAGES if len(start) else 0):
        belief = scores.copy()
        np.add.at(belief, end, message)
        told = (belief[start] - message[back])[:, :, None] + potential
        most = told.max(axis=1)
        new = most + np.log(np.exp(told - most[:, None, :]).sum(axis=1))
        message = (message + new - new.max(axis=1, keepdims=True)) / 2
    np.add.at(scores, end, message)
    return _softmax(scores) if len(scores) else scores


def _added(model: Field, text: str, known: list[tuple[int, int, int]], sure: float) -> list[tuple[int, int, int]]:
    words = Words()
    add_words(words, text, known)
    shares = label_shares(model, words)
    follows = {b for _, b in words.chain}
    out: list[tuple[int, int, int]] = []
    last = -1
    for i, (start, end) in enumerate(words.spans):
        kind = int(shares[i].argmax())
        if words.labels[i] or not kind or shares[i, kind] < sure:
            continue
        if kind == 4 and last == i - 1 and i in follows and out[-1][1] == 3:
            out[-1] = (out[-1][0], 3, end)  # a phone number may be written as several words
        else:
            out.append((start, kind - 1, end))
        last = i
    return out


_SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"


def _as_spans(found: list[tuple[int, int, int]]) -> list[dict]:
    return [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in found]


def learn_from(docs: DataFrame, text_col: str = "text", documents: int = TRAINING_DOCUMENTS) -> Field:
    """A field learned from the finds of the patterns in a bounded sample of short documents.

    The sample are the different texts with the smallest hashes. Only hashes are compared to
    find them, so no more texts than ``documents`` leave their tasks.
    """
    sample = docs.select(F.col(text_col).alias("text")).where(F.col("text").rlike("[0-9@]") & (F.length("text") <= TRAINING_LENGTH))
    hashed = sample.withColumn("hash", F.xxhash64("text"))
    last = hashed.select("hash").distinct().orderBy("hash").limit(documents).agg(F.max("hash")).first()[0]
    chosen = hashed.where(F.col("hash") <= F.lit(last)).dropDuplicates(["hash"])
    words = Words()
    for r in chosen.orderBy("hash").collect():  # at most 80 MB
        known = pattern_spans(r.text)
        add_words(words, r.text, known)
        if any(k == 3 for _, k, _ in known):
            add_words(words, r.text, known, bare=True)
    return learn(words)


def find_private(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sure: float = SURE, model: Field | None = None) -> DataFrame:
    """Spans of personal data in each whole text.

    Returns id_col, found (what the patterns find) and added (what the field adds where the
    patterns found nothing), each a list of kind, start and end in code points, by start.
    A NULL text counts as empty. Repeated rows, and rows without an id, are each kept; other
    columns are not carried. Without any find to learn from, nothing is added.
    """
    known = docs.sparkSession.sparkContext.broadcast(model or learn_from(docs, text_col))  # weights of a bounded sample
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, added = [], []
                for text in part.column("text").to_pylist():
                    spans = pattern_spans(text or "")
                    found.append(_as_spans(spans))
                    added.append(_as_spans(_added(known.value, text or "", spans, sure)))
                columns = [part.column("id"), pa.array(found, pa.list_(span)), pa.array(added, pa.list_(span))]
                yield pa.record_batch(columns, names=["id", "found", "added"])

    kind = dict(docs.dtypes)[id_col]
    spans = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {kind}, found {_SPANS}, added {_SPANS}")
    return spans.withColumnRenamed("id", id_col)
