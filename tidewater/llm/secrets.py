"""Find secrets: known forms by pattern, and other random strings by their characters.

Two character Markov models are trained on labelled samples from the corpus
itself: strings that a pattern finds are random, everything else is ordinary.
A long run of token characters is reported when random strings explain its
characters better than ordinary identifiers do, by a log-likelihood ratio above
``MARGIN``.  Where ordinary characters outweigh a random string in the same run,
as in the path of a URL, the stretches with the highest ratio are reported.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.text import Block, documents, free_name, map_blocks, spans

# Named values, cloud access keys and long hexadecimal strings.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
# Parts of a run of token characters.
PART = re.compile(r"[A-Za-z0-9]+")
KINDS = ("assign", "access", "hex", "random")

TOKEN = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
LEAST = 20
RUN = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % LEAST)
# Natural log of the odds that a random string must win by.
MARGIN = 32.0
MASK = "[secret]"

# States of the models: 0 is any other character, or the edge of a text.
_state = np.zeros(256, np.int64)
_state[list(TOKEN)] = np.arange(1, len(TOKEN) + 1)
STATES = len(TOKEN) + 1
_hex = np.zeros(256, bool)
_hex[list(b"0123456789abcdef")] = True

Span = tuple[int, int, int]


def pattern_spans(text: str, may_hold_hex: bool = True) -> list[Span]:
    """``(start, end, kind)`` in code points of all that the patterns find; start order, then kind."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    if may_hold_hex:
        found += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], s[2]))


def _rows_with_run(block: Block, inside: np.ndarray, least: int) -> np.ndarray:
    """Which rows hold a run of at least ``least`` such bytes."""
    starts, ends, first = spans(inside[block.data], block.offsets)
    long = np.append(0, np.cumsum(ends - starts >= least))
    return long[first[1:]] > long[first[:-1]]


def _pairs(text: bytes) -> np.ndarray:
    """The numbers of all state changes in a text, with its edges."""
    states = np.zeros(len(text) + 2, np.int64)
    states[1:-1] = _state[np.frombuffer(text, np.uint8)]
    return states[:-1] * STATES + states[1:]


def _add_identifiers(counts: np.ndarray) -> None:
    """Let one word in ten be followed by another as in identifiers: after a separator or in capitals."""
    last, first = counts[:, 0] / 10, counts[0] / 10
    last[0] = first[0] = 0
    for mark in _state[list(b"_-/=+")]:
        counts[:, mark] += last
        counts[mark] += first
        counts[mark, mark] += first.sum()
    small, capital = _state[97:123], _state[65:91]
    counts[:, capital] += np.outer(last, first[small] / max(first.sum(), 1))


def fit(docs: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of random against ordinary for every pair of characters.

    Counts cover the whole corpus.  The random model is half what was seen and
    half uniform, so that alphabets without a sample count as random too.
    """
    def run(block: Block) -> dict:
        states = np.insert(_state[block.data], block.offsets[1:], 0)
        everything = np.bincount(states[:-1] * STATES + states[1:], minlength=STATES ** 2)
        secret = np.zeros_like(everything)
        hexes = _rows_with_run(block, _hex, 32)
        for r in range(len(hexes)):
            text = block.text(r)
            for start, end, _ in pattern_spans(text, hexes[r]):
                value = re.split(r"[^A-Za-z0-9+/_.=-]", text[start:end])[-1]
                secret += np.bincount(_pairs(value.encode()), minlength=STATES ** 2)
        everything = np.maximum(everything - secret, 0)
        at = [np.flatnonzero(everything), np.flatnonzero(secret)]
        return {"secret": np.repeat([False, True], [len(a) for a in at]), "pair": np.concatenate(at),
                "times": np.concatenate([everything[at[0]], secret[at[1]]])}

    seen = (map_blocks(docs, ["text"], "secret boolean, pair int, times long", run)
            .groupBy("secret", "pair").agg(F.sum("times").alias("times")).toArrow().to_pydict())
    counts = np.zeros((2, STATES ** 2))
    counts[np.array(seen["secret"], int), np.array(seen["pair"], int)] = seen["times"]
    counts = counts.reshape(2, STATES, STATES)
    _add_identifiers(counts[0])
    ordinary, random = (counts + 0.5) / (counts + 0.5).sum(axis=2, keepdims=True)
    return np.log(0.5 * random + 0.5 / STATES) - np.log(ordinary)


def random_stretches(run: str, ratios: np.ndarray) -> list[tuple[int, int]]:
    """Where a run of token characters looks random: all of it, or else its best stretches of whole parts."""
    sums = np.append(0, np.cumsum(ratios.ravel()[_pairs(run.encode())[1:-1]]))
    if sums[-1] > MARGIN:
        return [(0, len(run))]
    found, waiting, parts = [], [(0, len(run))], None
    while waiting:
        low, high = waiting.pop()
        if high - low < LEAST:
            continue
        here = sums[low:high]
        last = int(np.argmax(here - np.minimum.accumulate(here)))
        first = int(np.argmin(here[:last + 1]))
        if here[last] - here[first] <= MARGIN:
            continue
        if parts is None:
            parts = np.array([m.span() for m in PART.finditer(run)]).reshape(-1, 2)
        # A part that shares two characters with the stretch belongs to it as a whole.
        start, end = low + first, low + last + 1
        shared = parts[(parts[:, 0] < end - 1) & (parts[:, 1] > start + 1)]
        if len(shared):
            start, end = max(low, int(shared[0, 0])), min(high, int(shared[-1, 1]))
        if end - start >= LEAST:
            found.append((start, end))
        waiting += [(low, start), (end, high)]
    return sorted(found)


def random_spans(text: str, ratios: np.ndarray, known: Iterable[Span] = ()) -> list[Span]:
    """Stretches of token characters that look random, outside of the ``known`` spans (in start order)."""
    found, at = [], 0
    for start, end, _ in [*known, (len(text), len(text), 0)]:
        for m in RUN.finditer(text, at, max(at, start)):
            found += [(m.start() + a, m.start() + b, 3) for a, b in random_stretches(m[0], ratios)]
        at = max(at, end)
    return found


def all_spans(block: Block, ratios: np.ndarray) -> list[tuple[list[Span], list[Span]]]:
    """Of each text: what the patterns find, and that with the random strings outside of it."""
    hexes, runs = _rows_with_run(block, _hex, 32), _rows_with_run(block, _state > 0, LEAST)
    out = []
    for r in range(len(hexes)):
        text = block.text(r)
        base = pattern_spans(text, hexes[r])
        more = random_spans(text, ratios, base) if runs[r] else []
        out.append((base, sorted(base + more, key=lambda s: (s[0], s[2]))))
    return out


def _said(found: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in found)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind and where they are; a null or empty text has none."""
    docs = documents(spark, folder)
    ratios = fit(docs)

    def run(block: Block) -> dict:
        found = all_spans(block, ratios)
        count = {f"n_{name}": [sum(s[2] == kind for s in every) for _, every in found] for kind, name in enumerate(KINDS)}
        return count | {"doc_id": block.rows.column("doc_id"), "spans": [_said(every) for _, every in found],
                        "base_sha256": [hashlib.sha256(_said(base).encode()).hexdigest() for base, _ in found]}

    return map_blocks(docs, ["doc_id", "text"], "doc_id long, n_assign long, n_access long, n_hex long, "
                      "base_sha256 string, spans string, n_random long", run)


def masked(text: str, found: list[Span]) -> str:
    """The text with every found stretch replaced by ``MASK``."""
    out, at = [], 0
    for start, end, _ in found:
        if start >= at:
            out += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*out, text[at:]])


def without_secrets(docs: DataFrame) -> DataFrame:
    """All documents, with secrets masked; ``n_chars`` follows the new text, other columns stay."""
    ratios = fit(docs)
    row, new = free_name(docs, "row"), "new_text"
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias(row), "text")
    schema = whole.schema.add(new, "string")

    def run(block: Block) -> dict:
        texts = block.rows.column("text")
        return {row: block.rows.column(row), "text": texts,
                new: [masked(block.text(r), every) if every else texts[r].as_py()
                      for r, (_, every) in enumerate(all_spans(block, ratios))]}

    changed = map_blocks(whole, [row, "text"], schema, run)
    columns = {c: F.col(f"{row}.`{c}`") for c in docs.columns if c != "text"} | {"text": F.col(new)}
    if "n_chars" in docs.columns:
        same = F.col("text").eqNullSafe(F.col(new))
        columns["n_chars"] = F.when(same, columns["n_chars"]).otherwise(
            F.length(new).cast(docs.schema["n_chars"].dataType))
    return changed.select(*[columns[c].alias(c) for c in docs.columns])
