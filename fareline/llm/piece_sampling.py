"""Sample distinct segmentations of texts into the pieces of a SentencePiece vocabulary.

A text's segmentations are the paths through a lattice of pieces.  Every path gets a random
(Gumbel) perturbation of its log probability; the k highest are k draws without replacement.
They are found best first, without listing paths: the first is a plain random walk, and each branch not
taken is a region whose highest perturbed value is drawn under that of the path above it.  The
next draw walks on from the region with the highest value, as A-star search does.

Random numbers are hashes of a seed, the row's key and the place in the text, so a row gets the same samples
wherever and whenever it is computed.
"""

from __future__ import annotations

from collections.abc import Generator, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fareline.llm.tables import map_arrow
from fareline.llm.text_arrays import _BYTE_CODES, BLANK, Texts, mix, slices, span_hashes

SPACE = "▁"
FULL = (1 << 32) - 1
CACHE_BYTES = 96 << 20
TOGETHER_BYTES = 1 << 20  # texts whose paths are walked together
WORD_BYTES = 120  # one word's entry in the dictionary of known words
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _uniform(keys: np.ndarray) -> np.ndarray:
    """A number strictly between 0 and 1 for each 64-bit key."""
    return ((mix(keys) >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


def _longer(values: np.ndarray, needed: int) -> np.ndarray:
    """The same values with zeros behind them, half as many again as are needed."""
    longer = np.zeros(needed + needed // 2, values.dtype)
    longer[:len(values)] = values
    return longer


class PieceLattice:
    """Lattices of all different words met so far, each with its leading blanks.

    Piece probabilities fall with the piece's rank in the vocabulary (Zipf's law), because a
    vocabulary learned by merging stores ranks, not probabilities.  Pieces never join a blank to
    the word before it, so a text's lattice is that of its words in a row.  Characters without a
    piece of their own are spelled in byte pieces.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.texts: list[bytes] = [b""] * size
        for b, i in enumerate(self.byte_ids.tolist()):
            self.texts[i] = bytes([b])
        self.log_p = -np.log(np.arange(size) + 1.0)
        by_size: dict[int, list[tuple[int, int]]] = {}
        self.longest = np.zeros(1 << 16, np.uint8)  # longest piece by its first two bytes
        for i in range(size):
            if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i):
                continue
            text = model.id_to_piece(i).replace(SPACE, " ")
            data = np.frombuffer(text.encode(), np.uint8)
            if len(data) and not (BLANK[data][1:] & ~BLANK[data][:-1]).any():
                self.texts[i] = data.tobytes()
                key = span_hashes(_BYTE_CODES[data], np.array([0]), np.array([len(data)]))[0]
                by_size.setdefault(len(data), []).append((int(key), i))
                if len(data) > 1:
                    pair = int(data[0]) << 8 | int(data[1])
                    self.longest[pair] = max(self.longest[pair], len(data))
        self.vocabulary = {n: tuple(np.array(c, t) for c, t in zip(zip(*sorted(own), strict=True), (np.uint64, np.int32), strict=True))
                           for n, own in sorted(by_size.items())}
        self.size_of = np.array([len(t) for t in self.texts], np.int64)
        self._forget()

    def held_bytes(self) -> int:
        """Memory taken by the lattices of known words."""
        return self.first_edge.nbytes + self.limits.nbytes + self.pieces.nbytes + WORD_BYTES * len(self.known)

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        # Filled from the front; the arrays grow by half when they are full.
        self.n_states = self.n_edges = 0
        self.first_edge, self.limits, self.pieces = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.uint32), np.zeros(1 << 16, np.int32)

    def _make_room(self, states: int, edges: int) -> None:
        if self.n_states + states + 1 > len(self.first_edge):
            self.first_edge = _longer(self.first_edge, self.n_states + states + 1)
        if self.n_edges + edges > len(self.limits):
            self.limits = _longer(self.limits, self.n_edges + edges)
            self.pieces = _longer(self.pieces, self.n_edges + edges)

    def _add(self, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Append the lattices of words given back to back; returns their first states."""
        ends = np.cumsum(sizes)
        end_of = np.repeat(ends, sizes)
        codes = _BYTE_CODES[data]
        at = np.arange(len(data))
        starts, pieces = [], []
        spelled = np.ones(len(data), bool)  # bytes of characters without a piece of their own
        char_size = np.select([data < 0x80, data < 0xC0, data < 0xE0, data < 0xF0], [1, 0, 2, 3], 4)
        room = np.minimum(end_of - at, np.r_[self.longest[data[:-1].astype(np.int64) << 8 | data[1:]], np.uint8(1)][:len(data)])
        here = at
        for n, (keys, ids) in self.vocabulary.items():
            here = here[room[here] >= n] if n > 1 else at
            hashes = span_hashes(codes, here, here + n)
            place = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
            hit = keys[place] == hashes
            starts.append(here[hit])
            pieces.append(ids[place[hit]])
            whole = starts[-1][char_size[starts[-1]] == n]
            for k in range(min(n, 4)):
                spelled[whole + k] = False
        spelled = np.flatnonzero(spelled)
        start, piece = np.concatenate([*starts, spelled]), np.concatenate([*pieces, self.byte_ids[data[spelled]]])

        # Probability of everything behind each place, from the words' ends backwards.
        word = np.repeat(np.arange(len(sizes)), sizes)
        state = at + word  # one more state per word, for its end
        behind = np.zeros(len(data) + len(sizes))
        left = end_of - at
        order = np.lexsort((start, left[start]))
        start, piece = start[order], piece[order]
        cuts = np.searchsorted(left[start], np.arange(1, int(sizes.max(initial=0)) + 2))
        share = np.zeros(len(start))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if a == b:
                continue
            own = slice(a, b)
            value = self.log_p[piece[own]] + behind[state[start[own]] + self.size_of[piece[own]]]
            opens = np.flatnonzero(np.r_[True, np.diff(start[own]) != 0])
            count = np.diff(np.r_[opens, b - a])
            top = np.maximum.reduceat(value, opens)
            total = top + np.log(np.add.reduceat(np.exp(value - np.repeat(top, count)), opens))
            behind[state[start[own][opens]]] = total
            share[own] = np.exp(value - np.repeat(total, count))
        order = np.argsort(start, kind="stable")
        start, piece, share = start[order], piece[order], share[order]
        edges = np.zeros(len(data) + len(sizes), np.int64)
        np.add.at(edges, state[start], 1)
        opens = np.flatnonzero(np.r_[True, np.diff(start) != 0])[:len(start)]
        sums = np.cumsum(share)
        sums -= np.repeat(sums[opens] - share[opens], np.diff(np.r_[opens, len(start)]))
        limits = np.minimum(np.round(sums * FULL).astype(np.int64), FULL)
        limits[np.r_[opens[1:], len(start)][:len(opens)] - 1] = FULL
        self._make_room(len(edges), len(start))
        base, new = self.n_states, slice(self.n_edges, self.n_edges + len(start))
        self.first_edge[base + 1:base + 1 + len(edges)] = self.n_edges + np.cumsum(edges)
        self.limits[new], self.pieces[new] = limits, piece
        self.n_states, self.n_edges = base + len(edges), new.stop
        return base + ends - sizes + np.arange(len(sizes))

    def states(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """(first state of each word's lattice, first word number of each text)."""
        starts, ends, first = texts.chunk_bounds()
        keys, where, which = np.unique(span_hashes(texts.codes(False), starts, ends), return_index=True, return_inverse=True)
        if self.held_bytes() > CACHE_BYTES:
            self._forget()
        places = np.array([self.known.get(k, -1) for k in keys.tolist()], np.int64)
        new = np.flatnonzero(places < 0)
        if len(new):
            begin, size = starts[where[new]], (ends - starts)[where[new]]
            at = np.repeat(begin - np.r_[0, np.cumsum(size)[:-1]], size) + np.arange(size.sum())
            places[new] = self._add(texts.data[at], size)
            self.known.update(zip(keys[new].tolist(), places[new].tolist(), strict=True))
        return places[which], first

    def walk(self, states: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Random paths from the states to their words' ends: (edges, states left, first edge per path)."""
        alive = np.flatnonzero(self.first_edge[states + 1] > self.first_edge[states])
        state, steps, taken, step = states[alive], np.zeros(len(states), np.int64), [], 0
        while len(alive):
            draw = np.minimum((mix(keys[alive] + np.uint64(step * int(_STEP) & (1 << 64) - 1)) >> np.uint64(32)).astype(np.int64), FULL - 1)
            edge = self.first_edge[state]
            short = np.flatnonzero(self.limits[edge] <= draw)
            while len(short):
                edge[short] += 1
                short = short[self.limits[edge[short]] <= draw[short]]
            taken.append((alive, edge, state))
            step += 1
            steps[alive] = step
            state = state + self.size_of[self.pieces[edge]]
            going = self.first_edge[state + 1] > self.first_edge[state]
            alive, state = alive[going], state[going]
        first = np.r_[0, np.cumsum(steps)]
        edges, left = np.zeros(first[-1], np.int64), np.zeros(first[-1], np.int64)
        for step, (path, edge, state) in enumerate(taken):
            edges[first[path] + step], left[first[path] + step] = edge, state
        return edges, left, first

    def widths(self, edges: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Each edge's share of its state's draws, out of FULL."""
        before = np.where(edges > self.first_edge[states], self.limits[edges - 1], 0)
        return self.limits[edges] - before


def _depth(location: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """How deep a Gumbel value at each location lies: under any bound b it is -logaddexp(-b, depth).

    The least depth is the highest value, so only that one needs the bound worked in.
    """
    return np.log(-np.log(_uniform(keys))) - location


def _spell(texts: list[bytes], ids: np.ndarray) -> str:
    """The text that the pieces spell, without the space before its first word."""
    return b"".join(map(texts.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def _sample_text(lattice: PieceLattice, words: np.ndarray, key: np.uint64, k: int, path: tuple[np.ndarray, np.ndarray, np.ndarray]
                 ) -> Generator[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray], list[tuple[np.ndarray, float, float]]]:
    """Up to k different paths of one text as (pieces, log probability, log inclusion score).

    Yields the states and keys of the paths it needs next and is sent what ``walk`` gives for them.
    """

    def regions(edges: np.ndarray, states: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Log probability up to each edge, and the depth of the best of the branches not taken there."""
        width = lattice.widths(edges, states)
        total = np.r_[0.0, np.cumsum(np.log(width / FULL))]
        with np.errstate(divide="ignore"):
            rest = total[:-1] + np.log((FULL - width) / FULL)
        keys = key + np.uint64(number << 40) + np.arange(1, len(edges) + 1, dtype=np.uint64) * _STEP
        return total, _depth(rest, keys ^ np.uint64(0x5555))

    value = float(-np.log(-np.log(_uniform(np.array([key]))[0])))
    edges, states, word = path
    total, depth = regions(edges, states, 0)
    found = [(edges, states, word, total, depth, value)]
    taken: dict[tuple[int, int], list[int]] = {}
    for number in range(1, k + 1):
        tops = [-np.logaddexp(-bound, depth.min(initial=np.inf)) for *_, depth, bound in found]
        source = int(np.argmax(tops))
        value = float(tops[source])
        if number == k or np.isneginf(value):
            break
        edges, states, word, total, depth, bound = found[source]
        at = int(depth.argmin())
        gone = taken.setdefault((source, at), [int(edges[at])])
        state = int(states[at])
        choices = np.arange(lattice.first_edge[state], lattice.first_edge[state + 1])
        width = np.where(np.isin(choices, gone), 0, lattice.widths(choices, np.full(len(choices), state))).astype(np.float64)
        own = key + np.uint64(number << 40)
        pick = int(np.searchsorted(np.cumsum(width), _uniform(np.array([own]))[0] * width.sum(), side="right"))
        gone.append(int(choices[pick]))
        left = width.sum() - width[pick]
        # What is left there lies under the new value; its depth is restated for the path's own bound.
        rest = _depth(total[at] + np.log(left / FULL), np.array([own ^ np.uint64(0x3333)]))[0] if left > 0 else np.inf
        with np.errstate(divide="ignore"):
            depth[at] = np.logaddexp(-value + np.log1p(-np.exp(min(value - bound, 0.0))), rest)
        # Walk on from the branch to the word's end, then through the words behind it.
        onward = np.r_[state + lattice.size_of[lattice.pieces[choices[pick]]], words[word[at] + 1:]]
        more, more_states, first = yield onward, own + np.arange(1, len(onward) + 1, dtype=np.uint64) * (_STEP << np.uint64(1))
        new = np.r_[edges[:at], choices[pick], more]
        new_states = np.r_[states[:at], state, more_states]
        new_word = np.r_[word[:at + 1], np.repeat(np.arange(word[at], word[at] + len(onward)), np.diff(first))]
        new_total, new_depth = regions(new, new_states, number)
        new_depth[:at + 1] = np.inf
        found.append((new, new_states, new_word, new_total, new_depth, value))
    samples = []
    for edges, _, _, total, *_ in found:
        # The chance to lie above the best value left out; far below it, that chance is the ratio itself.
        x = float(total[-1]) - value
        samples.append((lattice.pieces[edges], float(total[-1]), x if x < -30 else float(np.log(-np.expm1(-np.exp(min(x, 700.0)))))))
    return samples


def _side_by_side(lattice: PieceLattice, samplers: list[Generator]) -> list[list[tuple[np.ndarray, float, float]]]:
    """What each ``_sample_text`` returns; the paths that they need next are walked together."""
    samples, answers = [[] for _ in samplers], dict.fromkeys(range(len(samplers)))
    while answers:
        asked = {}
        for t, answer in answers.items():
            try:
                asked[t] = samplers[t].send(answer)
            except StopIteration as end:
                samples[t] = end.value
        answers = {}
        if asked:
            states, keys = map(np.concatenate, zip(*asked.values(), strict=True))
            edges, left, first = lattice.walk(states, keys)
            ends = np.cumsum([len(own) for own, _ in asked.values()]).tolist()
            for t, a, b in zip(asked, [0, *ends[:-1]], ends, strict=True):
                part = slice(first[a], first[b])
                answers[t] = edges[part], left[part], first[a:b + 1] - first[a]
    return samples


@cache
def _lattice(path: str) -> PieceLattice:
    """One lattice cache per Python worker."""
    return PieceLattice(path)


def sample_segmentations(documents: DataFrame, model: str, k: int = 2, seed: int = 0, decode: bool = False) -> DataFrame:
    """doc_id, sample (from 0, highest perturbed value first), ids, log_prob and log_inclusion.

    With ``decode`` there is also ``text``, spelled from ``ids`` as decode_pieces does, in the same pass.

    Gives ``k`` different segmentations of every whole text, or all it has if those are fewer.
    log_inclusion is the log of the chance that the segmentation is among the draws, given the
    best value left out; dividing by it makes sums over samples unbiased.  A null text counts as
    an empty one, whose only segmentation is a lone space piece (the vocabulary starts every
    text with a space).  Rows with equal doc_id and text get equal samples; other columns are not
    read; an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _lattice(model)
        for batch in batches:
            row_keys = batch["row_key"].to_numpy().view(np.uint64)
            for texts in slices(batch["text"], TOGETHER_BYTES):
                spaced = Texts(texts.first, np.insert(texts.data, texts.offsets[:-1], 32), texts.offsets + np.arange(len(texts) + 1))
                words, first = lattice.states(spaced)
                own = mix(row_keys[texts.first:texts.first + len(texts)] + np.uint64(seed))
                number = np.arange(len(words)) - np.repeat(first[:-1], np.diff(first))
                edges, states, begins = lattice.walk(words, np.repeat(own, np.diff(first)) + (number + 1).astype(np.uint64) * (_STEP << np.uint64(1)))
                word = np.repeat(number, np.diff(begins))
                parts = [slice(begins[a], begins[b]) for a, b in zip(first[:-1], first[1:], strict=True)]
                samplers = [_sample_text(lattice, words[first[t]:first[t + 1]], own[t], k, (edges[part], states[part], word[part]))
                            for t, part in enumerate(parts)]
                rows, ids, samples, logs, scores = [], [], [], [], []
                for t, drawn in enumerate(_side_by_side(lattice, samplers)):
                    for sample, (pieces, log_p, score) in enumerate(drawn):
                        rows.append(texts.first + t)
                        ids.append(pieces)
                        samples.append(sample)
                        logs.append(log_p)
                        scores.append(score)
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                columns = {"doc_id": batch["doc_id"].take(pa.array(rows)), "sample": pa.array(samples, pa.int32()),
                           "ids": pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids), pa.int32())),
                           "log_prob": pa.array(logs, pa.float64()), "log_inclusion": pa.array(scores, pa.float64())}
                if decode:
                    columns["text"] = pa.array([_spell(lattice.texts, own_ids) for own_ids in ids], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    keyed = documents.select("doc_id", "text", F.xxhash64("doc_id").alias("row_key"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    text = ", text string" if decode else ""
    return keyed.transform(map_arrow, run, f"doc_id {kind}, sample int, ids array<int>, log_prob double, log_inclusion double{text}")


def decode_pieces(samples: DataFrame, model: str) -> DataFrame:
    """All columns plus ``text``, spelled from ``ids``; the exact text that was segmented.  Null ids give null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = _lattice(model).texts
        for batch in batches:
            spelled = [None if ids is None else _spell(texts, np.array(ids, np.int64)) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_pydict({**{n: batch[n] for n in batch.schema.names}, "text": pa.array(spelled, pa.string())})

    samples = samples.drop("text")
    return samples.transform(map_arrow, run, samples.withColumn("text", F.lit("")).schema)
