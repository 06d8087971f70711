"""Encode texts into SentencePiece pieces, best segmentation first, and decode them.

A text is a lattice of the pieces that match it.  A forward pass finds the best
score up to every position; those scores are exact estimates for an A* search
from the end, which then yields segmentations from the best one on.  No piece
holds a space after another character, so a text falls into units (spaces and
the word after them) that are searched alone and then combined.  Line breaks and
tabs are units too, unless a piece holds one.  The forward pass runs over all new
units of a block at the same time.

A merge model only ranks its pieces, and sums of ranks compare nothing.  So the
score of a piece is its log-probability: the library encodes the corpus once, and
Spark counts the pieces.

Spaces stay as they are and characters without a piece become bytes, so decoding
gives back the exact text.
"""

from __future__ import annotations

import heapq
import os
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.llm.text import BASE, Block, documents, map_blocks

N_BEST = 5
# A worker keeps the segmentations of so many different units.
KEPT_UNITS = 500_000
# Units of up to so many characters share a forward pass, so many at a time.
SHORT, TOGETHER = 64, 20_000

Segmentation = tuple[float, tuple[int, ...]]
Edge = tuple[int, float, tuple[int, ...]]


def search(into: list[list[Edge]], forward: list[float], n: int) -> list[Segmentation]:
    """The ``n`` best paths of a lattice: A* from the end, with the forward scores as estimates."""
    order, out = 1, []
    waiting = [(-forward[-1], 0, len(into) - 1, 0.0, None)]
    while waiting and len(out) < n:
        total, _, at, behind, path = heapq.heappop(waiting)
        if not at:
            ids = []
            while path:
                ids += path[0]
                path = path[1]
            out.append((-total, tuple(ids)))
            continue
        for start, score, ids in into[at]:
            heapq.heappush(waiting, (-(forward[start] + score + behind), order, start, score + behind, (ids, path)))
            order += 1
    return out


class Growing:
    """A growing array: room doubles when it is full."""

    def __init__(self, dtype: type):
        self.size, self.room = 0, np.empty(1024, dtype)

    def extend(self, values: np.ndarray) -> None:
        end = self.size + len(values)
        if end > len(self.room):
            self.room = np.concatenate([self.room[:self.size], np.empty(2 * end - self.size, self.room.dtype)])
        self.room[self.size:end] = values
        self.size = end


class Pieces:
    """A SentencePiece vocabulary, with a score for each piece or else the model's own scores."""

    def __init__(self, path: str, scores: np.ndarray | None = None):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.byte = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        self.texts = {i: model.id_to_piece(i).replace("▁", " ").encode() for i in ids
                      if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        scores = [model.get_score(i) for i in ids] if scores is None else scores.tolist()
        self.found = {t.decode(): (i, scores[i], (i,)) for i, t in self.texts.items() if b" " not in t.lstrip(b" ")}
        self.texts |= {i: bytes([b]) for b, i in self.byte.items()}
        self.longest = max(map(len, self.found))
        apart = "".join(c for c in "\n\r\t" if not any(c in t for t in self.found))
        self.unit = re.compile(f" +[^ {apart}]*|[^ {apart}]+" + (f"|[{apart}]" if apart else ""))
        # A byte costs more than any learned piece.
        self.unknown = 2.0 * min(score for _, score, _ in self.found.values())
        self.others: dict[str, list[tuple[float, tuple[int, ...]]]] = {}
        self._forget()
        # Names of all beginnings of pieces, and the piece that each one is, if any.
        pieces = {self._names(t)[-1]: piece for t, piece in self.found.items()}
        self.begins = np.unique(np.array([name for t in self.found for name in self._names(t)], np.uint64))
        whole = [pieces.get(name, (-1, 0.0)) for name in self.begins.tolist()]
        self.ids, self.scores = np.array([p[0] for p in whole]), np.array([p[1] for p in whole])

    def _forget(self) -> None:
        """Start without known units.

        A unit has a number; by it, ``best_scores`` and ``losses`` tell the score of its
        best segmentation and what the second-best loses, ``ends`` where its ids end.
        """
        self.units: dict[str, int] = {}
        self.best_scores, self.losses = Growing(np.float64), Growing(np.float64)
        self.ids_of_units, self.ends = Growing(np.int32), Growing(np.int64)
        self.ends.extend(np.zeros(1, np.int64))

    def _keep(self, texts: list[str], scores: np.ndarray, losses: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.units.update(zip(texts, range(len(self.units), len(self.units) + len(texts))))
        self.ends.extend(self.ids_of_units.size + np.cumsum(sizes))
        self.ids_of_units.extend(ids)
        self.best_scores.extend(scores)
        self.losses.extend(losses)

    @staticmethod
    def _names(text: str) -> list[int]:
        """A 64-bit name for each beginning of ``text``."""
        name, out = 0, []
        for letter in text:
            name = (name + ord(letter) + 1) * int(BASE) % (1 << 64)
            out.append(name)
        return out

    def lattice(self, text: str) -> tuple[list[list[Edge]], list[float], float]:
        """The edges into each position, the best score up to it, and the loss of the second-best path."""
        into, forward, second = [[]], [0.0], [-np.inf]
        find, longest = self.found.get, self.longest
        for end in range(1, len(text) + 1):
            edges = [(start, piece[1], piece[2]) for start in range(max(0, end - longest), end)
                     if (piece := find(text[start:end]))]
            if not edges or edges[-1][0] < end - 1:
                missing = text[end - 1].encode()
                edges.append((end - 1, self.unknown * len(missing), tuple(self.byte[b] for b in missing)))
            best = next_best = -np.inf
            for start, score, _ in edges:
                total = forward[start] + score
                if total > best:
                    best, next_best = total, max(best, second[start] + score)
                else:
                    next_best = max(next_best, total)
            into.append(edges)
            forward.append(best)
            second.append(next_best)
        return into, forward, forward[-1] - second[-1]

    def best(self, text: str, n: int) -> list[Segmentation]:
        """The ``n`` best segmentations of a text, as scores and ids; ties in any fixed order."""
        into, forward, _ = self.lattice(text)
        return search(into, forward, n)

    def learn(self, texts: Iterable[str]) -> None:
        """Find the best segmentation of the units that are not known yet."""
        wanted = set(texts)
        if len(self.units) > KEPT_UNITS:
            self._forget()
        new = sorted(wanted - self.units.keys(), key=len)
        short = bisect_right(new, SHORT, key=len)
        for at in range(0, short, TOGETHER):
            self._learn_together(new[at:min(at + TOGETHER, short)])
        for text in new[short:]:
            into, forward, loss = self.lattice(text)
            score, ids = search(into, forward, 1)[0]
            self._keep([text], np.array([score]), np.array([loss]), np.array(ids), np.array([len(ids)]))

    def _learn_together(self, texts: list[str]) -> None:
        """Learn units in one forward pass; a character without a piece is noted as a negative id."""
        n, sizes = len(texts), np.array([len(t) for t in texts])
        unit = np.repeat(np.arange(n), sizes)
        place = np.arange(len(unit)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        letters = np.zeros((sizes.max(), n), np.uint64)
        letters[place, unit] = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        forward = np.full((len(letters) + 1, n), -np.inf)
        forward[0] = 0.0
        second = np.full(forward.shape, -np.inf)
        # The last piece of the best path to each position, and where it starts.
        last, origin = np.zeros(forward.shape, np.int64), np.zeros(forward.shape, np.int64)

        def extend(start, end, to, scores, ids):
            total, before = forward[start, to] + scores, forward[end, to]
            second[end, to] = np.maximum(np.maximum(second[end, to], np.minimum(total, before)),
                                         second[start, to] + scores)
            better = total > before
            to = to[better]
            forward[end, to], last[end, to], origin[end, to] = total[better], ids[better], start

        for start in range(len(letters)):
            at, names = np.arange(n), np.zeros(n, np.uint64)
            for end in range(start + 1, len(letters) + 1):
                longer = sizes[at] >= end
                at, names = at[longer], names[longer]
                names = (names + letters[end - 1, at] + np.uint64(1)) * BASE
                found = np.minimum(np.searchsorted(self.begins, names), len(self.begins) - 1)
                known = self.begins[found] == names
                piece = known & (self.ids[found] >= 0)
                extend(start, end, at[piece], self.scores[found[piece]], self.ids[found[piece]])
                if end == start + 1 and not piece.all():
                    missing = letters[start, at[~piece]].astype(np.int64)
                    n_bytes = 1 + (missing[:, None] >= [0x80, 0x800, 0x10000]).sum(axis=1)
                    extend(start, end, at[~piece], self.unknown * n_bytes, -1 - missing)
                at, names = at[known], names[known]
                if not len(at):
                    break
        at, position, owners, ids = np.arange(n), sizes, [], []
        while len(at):
            owners.append(at)
            ids.append(last[position, at])
            position = origin[position, at]
            at, position = at[position > 0], position[position > 0]
        owners, ids = np.concatenate(owners[::-1]), np.concatenate(ids[::-1])
        # Characters without a piece become their bytes.
        order = np.argsort(owners, kind="stable")
        owners, ids = owners[order], ids[order]
        spelled = [[self.byte[b] for b in chr(-1 - i).encode()] for i in ids[ids < 0].tolist()]
        times = np.ones(len(ids), np.int64)
        times[ids < 0] = [len(x) for x in spelled]
        owners, ids = np.repeat(owners, times), np.repeat(ids, times)
        ids[ids < 0] = list(chain.from_iterable(spelled))
        best = forward[sizes, np.arange(n)]
        self._keep(texts, best, best - second[sizes, np.arange(n)], ids, np.bincount(owners, minlength=n))

    def choices(self, unit: str) -> list[tuple[float, tuple[int, ...]]]:
        """The ``N_BEST`` best segmentations of a unit: how much each loses to the best, and its ids."""
        found = self.others.get(unit)
        if found is None:
            if len(self.others) >= KEPT_UNITS:
                self.others.clear()
            # Of equally good ones, the best that is known already comes first.
            at = self.units[unit]
            best = tuple(self.ids_of_units.room[self.ends.room[at]:self.ends.room[at + 1]].tolist())
            segmentations = self.best(unit, N_BEST)
            rest = [(segmentations[0][0] - score, ids) for score, ids in segmentations if ids != best]
            found = self.others[unit] = [(0.0, best), *rest][:N_BEST]
        return found

    def segmentations(self, texts: list[str]) -> list[tuple[list[np.ndarray], list[float]]]:
        """The ids and scores of the ``N_BEST`` best segmentations of each text."""
        split = [self.unit.findall(" " + text) for text in texts]
        self.learn(chain.from_iterable(split))
        first = np.cumsum([0, *map(len, split)])
        at = np.fromiter(map(self.units.__getitem__, chain.from_iterable(split)), np.int64, first[-1])
        # The best ids of all units, one after the other.
        begins, sizes = self.ends.room[at], self.ends.room[at + 1] - self.ends.room[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids_of_units.room[np.repeat(begins - ends[:-1], sizes) + np.arange(ends[-1])]
        scores, losses = self.best_scores.room[at], self.losses.room[at]
        return [self._combined(units, ids[ends[a]:ends[b]], ends[a:b + 1] - ends[a], scores[a:b].sum(), losses[a:b])
                for units, a, b in zip(split, first[:-1].tolist(), first[1:].tolist())]

    def encode(self, texts: list[str]) -> list[tuple[list[int], list[float]]]:
        """The best ids of each text and the scores of its ``N_BEST`` best segmentations."""
        return [(ids[0].tolist(), scores) for ids, scores in self.segmentations(texts)]

    def _combined(self, units: list[str], best: np.ndarray, ends: np.ndarray, total: float,
                  loss: np.ndarray) -> tuple[list[np.ndarray], list[float]]:
        # Only the units that lose least by their second choice can differ in one of the best.
        near = np.argpartition(loss, N_BEST - 1)[:N_BEST - 1].tolist() if len(loss) > N_BEST else range(len(loss))
        # What each segmentation loses, and the units in which it differs from the best one.
        found = [(0.0, ())]
        for i in near:
            found = sorted(((a + b, (*changes, (i, other)) if rank else changes)
                            for a, changes in found for rank, (b, other) in enumerate(self.choices(units[i]))),
                           key=lambda x: x[0])[:N_BEST]
        out = []
        for _, changes in found:
            parts, at = [], 0
            for i, other in sorted(changes):
                parts += [best[at:ends[i]], np.array(other, np.int32)]
                at = ends[i + 1]
            out.append(np.concatenate([*parts, best[at:]]))
        return out, [float(total - x) for x, _ in found]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace")[1:]


_loaded: dict[tuple[str, bytes | None], Pieces] = {}


def loaded(path: str, scores: bytes | None = None) -> Pieces:
    """The vocabulary with these scores (64-bit floats); a worker keeps the last one."""
    if (path, scores) not in _loaded:
        _loaded.clear()
        _loaded[path, scores] = Pieces(path, None if scores is None else np.frombuffer(scores))
    return _loaded[path, scores]


_encoders: dict[str, object] = {}


def piece_counts(docs: DataFrame, model: str) -> DataFrame:
    """How often the model's own encoder uses each piece in the texts: (piece, n)."""
    def run(block: Block) -> dict:
        if model not in _encoders:
            from sentencepiece import SentencePieceProcessor

            _encoders[model] = SentencePieceProcessor(model_file=model)
        counts = np.zeros(_encoders[model].get_piece_size(), np.int64)
        for r in range(len(block.rows)):
            counts += np.bincount(np.array(_encoders[model].encode(block.text(r)), np.int64), minlength=len(counts))
        used = np.flatnonzero(counts)
        return {"piece": used, "n": counts[used]}

    return map_blocks(docs, ["text"], "piece int, n long", run).groupBy("piece").agg(F.sum("n").alias("n"))


def piece_scores(docs: DataFrame, model: str) -> np.ndarray:
    """The log-probability of every piece in the texts; half a use is added to each.

    Only the counts, as many as the vocabulary has pieces, reach the caller.
    """
    from sentencepiece import SentencePieceProcessor

    found = piece_counts(docs, model).toArrow()
    counts = np.full(SentencePieceProcessor(model_file=model).get_piece_size(), 0.5)
    counts[found.column("piece").to_numpy()] += found.column("n").to_numpy()
    return np.log(counts / counts.sum())


def _lists(parts: list, of: pa.Array) -> pa.Array:
    """An Arrow array of lists: as many items of ``of`` in each as the part of that place has."""
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, parts)]), pa.int32()), of)


_tables: dict[str, pa.Array] = {}


def texts_of(ids: pa.Array, path: str) -> pa.Array:
    """The texts of lists of piece ids (null: null); control pieces have none."""
    if path not in _tables:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        _tables[path] = pa.array([
            bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i)
            else b"" if model.is_control(i) or model.is_unknown(i) else model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(model.get_piece_size())], pa.binary())
    found = pc.list_flatten(ids)
    sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()),
                                                     _tables[path].take(found)), b"")
    return pa.array([None if gone else text.decode("utf-8", "replace")[1:]
                     for text, gone in zip(joined.to_pylist(), ids.is_null().to_pylist())], pa.string())


def decoded(ids: Column, model: str) -> Column:
    """The text of a column of piece ids."""
    def run(column: pa.Array) -> pa.Array:
        return texts_of(column, model)

    return F.arrow_udf(run, "string")(ids)


def segment(docs: DataFrame, model: str, keep: list[str], more: str = "",
            derive: Callable[[Block, list[np.ndarray]], dict] | None = None,
            scores: np.ndarray | None = None) -> DataFrame:
    """The columns ``keep`` with the best segmentations of each text, from the best one on.

    ``ids`` has the piece ids of each segmentation and ``scores`` its score; there
    are fewer than ``N_BEST`` if a text has no more.  A null text is empty.
    Pieces score as in these texts, unless ``scores`` has a log-probability for each.
    ``derive`` can add the columns ``more`` from each text's best ids in the same pass.
    """
    added = StructType.fromDDL("ids array<array<int>>, scores array<double>" + (more and f", {more}"))
    fields = StructType([*docs.select(*keep).schema.fields, *added.fields])
    known = (piece_scores(docs, model) if scores is None else np.asarray(scores, np.float64)).tobytes()

    def run(block: Block) -> dict:
        found = loaded(model, known).segmentations([block.text(r) for r in range(len(block.rows))])
        each = [ids for every, _ in found for ids in every]
        return {c: block.rows.column(c) for c in keep} | {
            "ids": _lists([every for every, _ in found], _lists(each, pa.array(np.concatenate(each)))),
            "scores": [scores for _, scores in found]} | (derive(block, [every[0] for every, _ in found]) if derive else {})

    return map_blocks(docs, keep if "text" in keep else [*keep, "text"], fields, run)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The best segmentations of every document, with the best one's number of pieces and CRC-32.

    The CRC is of little-endian 32-bit ids; ``decoded`` tells whether they give back the text.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def derive(block: Block, best: list[np.ndarray]) -> dict:
        texts = texts_of(_lists(best, pa.array(np.concatenate(best))), model)
        return {"n_pieces": [len(ids) for ids in best], "ids_crc32": [zlib.crc32(ids.astype("<u4")) for ids in best],
                "decoded": [text.as_py() == block.text(r) for r, text in enumerate(texts)]}

    found = segment(documents(spark, folder), model, ["doc_id"], "n_pieces long, ids_crc32 long, decoded boolean", derive)
    return found.select("doc_id", "n_pieces", "ids_crc32", "scores", "decoded", "ids")
