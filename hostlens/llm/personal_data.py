"""Personal data in texts: patterns for what has a fixed form, a trained word model for names and secrets."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator
from copy import copy
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.crf import ChainModel, fit_chain
from hostlens.llm.words import Words, text_slices

PATTERN_KINDS = ("email", "ip", "card", "phone")
MODEL_KINDS = ("name", "secret")

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A number never starts inside a run of digits: the run's start would have matched or failed alike.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, looked for around each @ so that long runs of letters cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield start, done
        else:
            done = max(done, at + 1)
        at = text.find("@", done)


def _luhn(digits: str) -> bool:
    """The check digit of card numbers."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Personal data of fixed form as (kind, start, end), by kind, then start."""
    found = [("email", *span) for span in _emails(text)] if "@" in text else []
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match[0].split(".")):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *match.span()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 8 <= sum(c.isdigit() for c in match[0]) <= 15:
                found.append(("phone", *match.span()))
    return found


GIVEN_NAMES = (
    "Ahmed Ali Amina Ana Andrew Anna Antonio Carlos Charlotte Daniel David Elena Emily Emma Fatima Hannah Hans Hiroshi Ivan James Jean John "
    "José Joseph Juan Julia Karen Kofi Laura Linda Luis Maria Mary Mei Michael Mohammed Nadia Olga Omar Patricia Paul Pedro Peter Pierre "
    "Priya Rahul Robert Sarah Sofia Susan Thomas William Yuki Zoë"
).split()
"""Common given names, a hint to the model."""

# G: a common given name, F: any given name, L: a family name, S: a secret, w: a word, W: a word with a capital.
_FRAMES = """My name is F L and I live here.
w w my name is F L w
Please contact Mr. L about the w.
Dear Mrs. L, thank you for your w.
Dear F, w w w
Signed by Dr. F L on Monday.
The patient F L, born in spring, was w today.
Contact: F L for details
Kind regards, F L
w w G L w w w.
G L w the w w.
w w. G L w w
w w to G and w w.
token = S
Set api_key = S before you start.
w w password: S
secret = S and then w the w
The token is passed to the w, which reads one w.
The General Public License applies to this W.
Is this the way to the Old Town Hall? Yes.
He said that my name is nothing new.
My w is w w. The name is w w.
Please contact the W w about w.
Dear w, w w
Version 2.0 of 2021 has 14 parts and 3.5 pages
One | Two | Three | Four | 5 | six
The The The The The
W W W W
commit 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b fixes the w
W w w w w. W w, w w w. W w w!
W. W w w W w w. W
w w W w w w W w, w W. W w
W w the W of W w and W W w.""".splitlines()


def training_sentences() -> list[tuple[str, str]]:
    """A labelled table: sentences, and for each word o (other), n (name) or s (secret).

    All of it is made up. Most words are random syllables, so that the model
    learns from what stands around a word, not from the word itself.
    """
    rng = random.Random(4)
    secrets = ['"9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"', "'ghx_A81kd93LLs02mQz7'", "Tr0ub4dor&3xyz9", '"0b7e33c1d2aa4f6e8b90"']

    def word() -> str:
        return "".join(rng.choices(["an", "ber", "co", "di", "é", "ten", "lo", "ing", "o", "ü", "sh", "ra", "th"], k=rng.randint(1, 5)))

    fill = {
        "G": lambda: (rng.choice(GIVEN_NAMES), "n"),
        "F": lambda: (rng.choice([rng.choice(GIVEN_NAMES), word().capitalize()]), "n"),
        "L": lambda: (rng.choice(["", "", "", "O'", "Mc", word().capitalize() + "-"]) + word().capitalize(), "n"),
        "S": lambda: (rng.choice(secrets), "s"),
        "w": lambda: (word(), "o"),
        "W": lambda: (word().capitalize(), "o"),
    }
    rows = []
    for frame in _FRAMES:
        for k in range(24):
            words, labels = [], ""
            for item in frame.split():
                bare = item.rstrip(".,!")
                text, label = fill[bare]() if bare in fill else (bare, "o")
                words.append(text + item[len(bare) :])
                labels += label
            if "n" not in labels and "s" not in labels and k % 6 == 0:
                mark = rng.choice(["", "!!", "###", ","])
                words = [w.upper() + mark for w in words]
            rows.append((" ".join(words), labels))
    return rows


_KIND = np.full(256, 4)  # other bytes
for _k, _range in enumerate((range(0x61, 0x7B), range(0x41, 0x5B), range(0x30, 0x3A), range(0x80, 0x100))):
    _KIND[list(_range)] = _k
_SHAPES = 5 * 32 * 4
_PLACES = 4 * 32
_ALNUM = _KIND < 4


def _without_marks(words: Words) -> Words:
    """The same words without the punctuation around them; those that are nothing else stay whole."""
    inner = np.flatnonzero(_ALNUM[words.data])
    first, end = np.searchsorted(inner, words.starts), np.searchsorted(inner, words.ends)
    some = first < end
    out = copy(words)
    out.starts, out.ends = words.starts.copy(), words.ends.copy()
    out.starts[some], out.ends[some] = inner[first[some]], inner[end[some] - 1] + 1
    return out


def _line_starts(words: Words) -> np.ndarray:
    """Whether each word is the first of its line."""
    breaks, rows = np.append(0, np.cumsum(words.data == 0x0A))[words.starts], words.rows()
    return np.append(True, (breaks[1:] != breaks[:-1]) | (rows[1:] != rows[:-1]))[: len(words)]


def _features(words: Words, known: np.ndarray) -> np.ndarray:
    """Feature numbers of each word: its shape, its place, whether it is a known word, and the known words before it.

    The place says whether a sentence starts here, how the word is capitalised,
    and whether it or the word before is a given name or has a capital.
    """
    bare = _without_marks(words)
    kinds = _KIND[words.data]
    holds = np.zeros(len(words), np.int64)
    for k in range(5):
        total = np.append(0, np.cumsum(kinds == k))
        holds |= (total[words.ends] > total[words.starts]).astype(np.int64) << k
    length = np.searchsorted([4, 10, 18], words.ends - words.starts, "left")
    shape = (kinds[words.starts] * 32 + holds) * 4 + length

    hashes, starts = bare.hashes(), _line_starts(words)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    word = np.where(known[at] == hashes, at + 1, 0)
    lines = np.cumsum(starts)
    before = np.zeros((2, len(words)), np.int64)
    for k in (1, 2):
        before[k - 1, k:] = np.where(lines[k:] == lines[:-k], word[:-k], 0)

    capital = _KIND[words.data[bare.starts]] == 1
    capital |= (words.data[bare.starts] == 0xC3) & (words.data[np.minimum(bare.starts + 1, len(words.data) - 1)] < 0x9F)  # À to Þ
    case = capital + 2 * (holds & 1)  # neither, all capitals, small letters, a capital and small letters
    given = np.isin(hashes, _given_names())
    ended = np.isin(words.data[words.ends - 1], np.frombuffer(b".!?:", np.uint8))
    same = ~starts[1:]
    place = case * 32 + given * 16
    place[1:] += same * (given[:-1] * 8 + capital[:-1] * 4 + ended[:-1] * 2)
    place += starts
    size = len(known) + 1
    first = _SHAPES + _PLACES
    return np.stack([shape, _SHAPES + place, first + word, first + size + before[0], first + 2 * size + before[1]], 1)


@lru_cache(maxsize=1)
def _given_names() -> np.ndarray:
    return Words(pa.array(GIVEN_NAMES)).hashes()


@lru_cache(maxsize=1)
def word_model() -> tuple[ChainModel, np.ndarray]:
    """The model and the hashes of the words that it knows, trained on ``training_sentences``."""
    texts, labels = zip(*training_sentences(), strict=True)
    words = Words(pa.array(texts))
    hashes, counts = np.unique(_without_marks(words).hashes()[np.array([c == "o" for row in labels for c in row])], return_counts=True)
    known = hashes[counts >= 20]
    features = _features(words, known)
    parts = [slice(a, b) for a, b in zip(words.first, words.first[1:], strict=False)]
    numbers = [np.array(["ons".index(c) for c in row]) for row in labels]
    return fit_chain([features[p] for p in parts], numbers, _SHAPES + _PLACES + 3 * (len(known) + 1), 3), known


def _model_spans(texts: pa.Array, model: ChainModel, known: np.ndarray) -> list[list[tuple[str, int, int]]]:
    """Names and secrets of each text. Lines are decoded as sequences of their own."""
    words = Words(texts)
    spans: list[list[tuple[str, int, int]]] = [[] for _ in range(len(texts))]
    if not len(words):
        return spans
    rows, starts = words.rows(), np.flatnonzero(_line_starts(words))
    labels = model.decode(_features(words, known), starts)
    begins = labels > 0
    begins[1:] &= (labels[1:] != labels[:-1]) | (rows[1:] != rows[:-1])
    begins[starts] = labels[starts] > 0
    chars = np.append(0, np.cumsum((words.data & 0xC0) != 0x80))
    for first in np.flatnonzero(begins).tolist():
        last = first
        while last + 1 < len(labels) and labels[last + 1] == labels[first] and not begins[last + 1] and rows[last + 1] == rows[first]:
            last += 1
        inner = np.flatnonzero(_ALNUM[words.data[words.starts[first] : words.ends[last]]]) + words.starts[first]
        if len(inner):
            before = chars[words.offsets[rows[first]]]
            end = chars[inner[-1] + 1] if inner[-1] + 1 < len(chars) else chars[-1]
            spans[rows[first]].append((MODEL_KINDS[labels[first] - 1], int(chars[inner[0]] - before), int(end - before)))
    return spans


def personal_data(documents: DataFrame) -> DataFrame:
    """Personal data of every whole text: columns doc_id, found.

    ``found`` is an array of (kind, start, end) in characters, end exclusive: by
    kind in the order of ``PATTERN_KINDS`` and ``MODEL_KINDS``, then by start.
    What the model finds is left out where it overlaps a pattern's match. Every
    input row gives one output row; null and empty texts hold nothing.
    """
    model, known = word_model()

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for part in text_slices(batches, "text"):
            out = []
            more = _model_spans(part.column("text"), model, known)
            for text, guesses in zip(part.column("text").to_pylist(), more, strict=True):
                fixed = pattern_spans(text or "")
                guesses = [g for g in guesses if not any(g[1] < end and start < g[2] for _, start, end in fixed)]
                guesses.sort(key=lambda g: (MODEL_KINDS.index(g[0]), g[1]))
                out.append([{"kind": k, "start": a, "end": b} for k, a, b in fixed + guesses])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(out, kind)], ["doc_id", "found"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, found array<struct<kind:string,start:long,end:long>>")


def personal_data_digests(spark: SparkSession, folder: str) -> DataFrame:
    """What personal data all ``documents`` hold: counts by kind, a digest of the pattern matches, and all spans as text."""
    found = personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    fixed = F.filter("found", lambda s: s["kind"].isin(*PATTERN_KINDS))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size("found") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in PATTERN_KINDS]
    return found.select("doc_id", *counts, F.sha2(written(fixed), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))
