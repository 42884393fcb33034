"""Pack tokenised documents into as few fixed-length training sequences as possible.

The plan works on counts of pieces per length, never on the pieces themselves, so its size
depends on the sequence length alone.  Long pieces are sorted, cut into groups of equal
cardinality and rounded up to their group's longest (linear grouping).  With so few sizes left,
the configurations that fill sequences best are found by column generation.  The real lengths
then take the rounded ones' places, and short pieces go where they fit most tightly.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from fareline.llm.tables import keep, map_arrow
from fareline.llm.text_arrays import BLANK, Texts, slices, span_hashes

GROUPS = 48
MAX_CACHED = 400_000
# Blanks beyond ASCII, which the tokenizer joins to neighbouring ones.
OTHER_BLANKS = "[\u0085   -     　]"
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"


class ChunkEncoder:
    """Token ids of whole texts, encoding every different word with its leading blanks once.

    The tokenizer never joins characters across the start of a run of blanks, so the ids of a
    text are those of its chunks in order.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        # A byte-level vocabulary writes every byte as one character.
        self.size_of = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(self.tokenizer.get_vocab_size())])
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.int64)

    def _encode_chunks(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, ends): ids of chunks given back to back, and where those of each chunk end.

        Chunks are encoded in long runs, which is much faster than one by one.  A run goes on only
        where a word is followed by a blank, as in a text; a byte beyond ASCII may end a blank.
        """
        inner = np.unique(ends[(ends > 0) & (ends < len(data))])
        before = data[inner - 1]
        cuts = inner[(before >= 0x80) | BLANK[before] | ~BLANK[data[inner]]]
        raw = data.tobytes()
        runs = [raw[a:b].decode() for a, b in pairwise([0, *cuts.tolist(), len(raw)])]
        encoded = self.tokenizer.encode_batch_fast(runs, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in encoded), np.int64)
        return ids, np.searchsorted(np.cumsum(self.size_of[ids]), ends, side="right")

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """(ids, first): ids of all texts, and where those of each text begin."""
        starts, ends, first = texts.chunk_bounds()
        hashes, where, which = np.unique(span_hashes(texts.codes(False), starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > MAX_CACHED:
            self._forget()
        places = np.array([self.known.get(h, -1) for h in hashes.tolist()], np.int64)
        new = np.flatnonzero(places < 0)
        if len(new):
            begin, size = starts[where[new]], (ends - starts)[where[new]]
            chunk_ends = np.cumsum(size)
            ids, id_ends = self._encode_chunks(texts.data[np.repeat(begin - chunk_ends + size, size) + np.arange(chunk_ends[-1])], chunk_ends)
            places[new] = np.arange(len(new)) + len(self.starts) - 1
            self.known.update(zip(hashes[new].tolist(), places[new].tolist(), strict=True))
            self.starts, self.ids = np.r_[self.starts, self.starts[-1] + id_ends], np.r_[self.ids, ids]
        places = places[which]
        begin, size = self.starts[places], self.starts[places + 1] - self.starts[places]
        total = np.r_[0, np.cumsum(size)]
        return self.ids[np.repeat(begin - total[:-1], size) + np.arange(total[-1])], total[first]


@cache
def _encoder(path: str) -> ChunkEncoder:
    """One encoder per Python worker."""
    return ChunkEncoder(path)


def _cut(tokenizer: str, capacity: int, end_id: int):
    """Cut every text's ids into pieces and number those of equal length within the partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen, part = _encoder(tokenizer), np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            odd = pc.fill_null(pc.match_substring_regex(batch["text"], OTHER_BLANKS), False).to_numpy(zero_copy_only=False)
            docs = batch["doc_id"].to_pylist()
            for texts in slices(batch["text"]):
                ids, first = encoder.encode(texts)
                rows = []
                for k in range(len(texts)):
                    own = ids[first[k]:first[k + 1]]
                    if odd[texts.first + k]:
                        own = encoder.tokenizer.encode(batch["text"][texts.first + k].as_py(), add_special_tokens=False).ids
                    own = np.append(own, end_id).astype("<u4")
                    start, number = 0, 0
                    while start < len(own):
                        length = (len(own) - start) % capacity or capacity
                        rows.append((docs[texts.first + k], number, start, length, zlib.crc32(own[start:start + length]), part, int(seen[length])))
                        seen[length] += 1
                        start, number = start + length, number + 1
                names = ("doc_id", "piece", "start", "length", "ids_crc32", "part", "nth")
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return run


def _best_configurations(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[float, np.ndarray]]:
    """Configurations (how many of each size) and how often to use them, by column generation."""
    n = len(sizes)
    columns = np.diag(capacity // sizes).astype(float)
    for _ in range(20 * n):
        prices = np.linalg.solve(columns.T, np.ones(n))
        # The most valuable filling of one sequence at these prices.
        value, taken = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(int(sizes.min()), capacity + 1):
            fits = np.flatnonzero(sizes <= room)
            gains = value[room - sizes[fits]] + prices[fits]
            best = int(gains.argmax())
            value[room], taken[room] = max((gains[best], fits[best]), (value[room - 1], -1))
        if value[capacity] <= 1 + 1e-9:
            break
        entering, room = np.zeros(n), capacity
        while room > 0:
            if taken[room] < 0:
                room -= 1
            else:
                entering[taken[room]] += 1
                room -= sizes[taken[room]]
        used, change = np.linalg.solve(columns, counts), np.linalg.solve(columns, entering)
        ratio = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        columns[:, int(ratio.argmin())] = entering
    return [(u, columns[:, k].astype(int)) for k, u in enumerate(np.linalg.solve(columns, counts)) if u >= 1]


def plan_sequences(counts: np.ndarray, groups: int = GROUPS) -> list[tuple[int, list[int]]]:
    """(how many sequences, lengths of their pieces in order) that use counts[n] pieces of length n."""
    capacity, left = len(counts) - 1, counts.copy()
    plan: list[tuple[int, list[int]]] = [(int(left[capacity]), [capacity])]
    left[capacity] = 0
    long = np.arange(capacity, capacity // 8, -1)
    order = np.cumsum(left[long])
    if len(order) and order[-1]:
        # The group of a length is that of its first piece; it is rounded up to the group's longest.
        group = (order - left[long]) * groups // order[-1]
        present = left[long] > 0
        kinds = np.unique(group[present])
        members = [long[present & (group == g)] for g in kinds]
        sizes, demand = np.array([m[0] for m in members]), np.array([left[m].sum() for m in members], float)
        for times, configuration in _best_configurations(sizes, demand, capacity):
            todo = int(times)
            while todo:
                take: list[int] = []
                for m, copies in zip(members, configuration, strict=True):
                    for _ in range(copies):
                        take.append(next((int(x) for x in m if left[x] > take.count(int(x))), 0))
                if 0 in take:
                    break
                many = min([todo, *(int(left[x]) // take.count(x) for x in set(take))])
                for x in take:
                    left[x] -= many
                plan.append((many, take))
                todo -= many
    # Best fit from the longest of the rest down: each piece goes where the least room remains.
    open_bins: dict[int, list[tuple[int, list[int]]]] = {}
    for many, take in plan:
        open_bins.setdefault(capacity - sum(take), []).append((many, take))
    for length in range(capacity, 0, -1):
        rooms = sorted(r for r in open_bins if r >= length)
        while left[length]:
            if not rooms:
                open_bins.setdefault(capacity, []).append((int(left[length]), []))
                rooms = [capacity]
            many, take = open_bins[rooms[0]].pop()
            each = min(rooms[0] // length, int(left[length]))
            used = min(many, int(left[length]) // each)
            if used < many:
                open_bins[rooms[0]].append((many - used, take))
            open_bins.setdefault(rooms[0] - each * length, []).append((used, take + [length] * each))
            left[length] -= used * each
            if not open_bins[rooms[0]]:
                del open_bins[rooms.pop(0)]
    return [(many, take) for bins in open_bins.values() for many, take in bins if many and take]


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Where every piece of every document goes: sequence_id and offset, gapless from 0.

    Ids are those of the tokenizer file, then end_id.  Only documents longer than ``capacity``
    are cut; their first piece may be shorter than a full one.  Returns doc_id, piece (from 0),
    start, length, ids_crc32 (of the ids as little-endian 32-bit numbers), sequence_id, offset.
    A null or empty text is the end id alone; repeated rows are packed each; other columns are
    not read; an empty table gives an empty result.
    """
    pieces = keep(documents.select("doc_id", "text").transform(map_arrow, _cut(tokenizer, capacity, end_id), PIECE))
    by_part = pieces.groupBy("length", "part").count()
    before = by_part.select("length", "part", (F.sum("count").over(
        Window.partitionBy("length").orderBy("part")) - F.col("count")).alias("before"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in by_part.groupBy("length").agg(F.sum("count").alias("n")).collect():  # one row per length
        counts[row["length"]] = row["n"]

    slots: dict[int, list[tuple[int, int, int]]] = {}
    sequence = 0
    for many, lengths in plan_sequences(counts):
        for offset, length in zip(np.cumsum([0, *lengths[:-1]]).tolist(), lengths, strict=True):
            slots.setdefault(length, []).append((many, sequence, offset))
        sequence += many
    table = {length: np.array(own, np.int64) for length, own in slots.items()}
    ends = {length: np.cumsum(own[:, 0]) for length, own in table.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, nth = batch["length"].to_numpy(), batch["nth"].to_numpy() + batch["before"].to_numpy()
            sequence_id, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
            for x in np.unique(length).tolist():
                own = length == x
                slot = np.searchsorted(ends[x], nth[own], side="right")
                sequence_id[own] = table[x][slot, 1] + nth[own] - ends[x][slot] + table[x][slot, 0]
                offset[own] = table[x][slot, 2]
            columns = {name: batch[name] for name in ("doc_id", "piece", "start", "length", "ids_crc32")}
            yield pa.RecordBatch.from_pydict(columns | {"sequence_id": pa.array(sequence_id), "offset": pa.array(offset)})

    return pieces.join(before, ["length", "part"]).transform(
        map_arrow,
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
