"""Find stretches of words that repeat with a short period, such as a sentence looped many times.

A run is a stretch whose words equal those one period further on, at least `periods` times the
period long, and as long as it can be.  Comparing words at every distance would cost the square
of a text's length.  Instead each dyadic scale t = 8, 16, ... has synchronising positions: those
where the least hash of a t-word window, among the t + 1 windows from there on, is the first or the
last.  They depend on the next 2t words alone, so equal contexts are selected alike, and every
stretch of t positions has one.  Within a run whose period lies between t and 2t, the next position with
the same 2t words is therefore exactly one period away; the pair proposes the period, which is
then extended both ways.  Windows inside a run of a quarter of the scale or less would all be selected;
they are left out, since that run is known by then.  Periods up to 8 are found by comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.tables import map_arrow
from fareline.llm.text_arrays import mix, slices, span_hasher

SMALLEST_SCALE = 8
NO_WINDOW = np.uint64(2**64 - 1)
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _stretches(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(starts, ends) of the stretches of true flags."""
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False]))
    return edges[::2], edges[1::2]


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The least of the `width` values from each place on."""
    lowest, covered = values, 1
    while covered < width:
        step = min(covered, width - covered)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        covered += step
    return lowest


def _agreement(equal, limit: np.ndarray) -> np.ndarray:
    """The largest length up to `limit` for which equal(length) holds, for each pair of places."""
    low, high = np.zeros_like(limit), limit.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        fits = equal(middle)
        low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
    return low


def _proposals(words: np.ndarray, hashed, known: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, period) of neighbouring synchronising positions with equal contexts."""
    window = np.arange(len(words) - scale + 1)
    ids = hashed(window, window + scale)
    inner = known[(known[:, 2] * 4 <= scale) & (known[:, 1] - known[:, 0] >= scale)]
    change = np.zeros(len(ids) + 1, np.int64)
    np.add.at(change, inner[:, 0], 1)
    np.add.at(change, inner[:, 1] - scale + 1, -1)
    ids[np.cumsum(change[:-1]) > 0] = NO_WINDOW
    lowest = _lowest(ids, scale + 1)
    at = np.flatnonzero((lowest != NO_WINDOW) & ((ids[:len(lowest)] == lowest) | (ids[scale:] == lowest)))
    context = hashed(at, at + 2 * scale)
    order = np.argsort(context, kind="stable")
    place, after, context = at[order][:-1], at[order][1:], context[order]
    period = after - place
    fits = (context[:-1] == context[1:]) & (period > scale) & (period <= 2 * scale)
    place, period = place[fits], period[fits]
    order = np.lexsort((place, period))
    place, period = place[order], period[order]
    # A pair whose context starts within the one before it, at the same period, belongs to the same run.
    fresh = np.r_[True, (period[1:] != period[:-1]) | (place[1:] > place[:-1] + 2 * scale)][:len(place)]
    return place[fresh], period[fresh]


def find_runs(words: np.ndarray, longest: int, periods: int = 4, least: int = 6) -> np.ndarray:
    """Rows (start, end, period) of all runs in a sequence of word hashes, by start and period.

    A run has `periods` times its smallest period or more, and `least` words or more; `periods`
    must be 4 or more.  No run may be longer than `longest`, the length of the longest text in it.
    """
    found = [np.zeros((0, 3), np.int64)]
    for period in range(1, min(SMALLEST_SCALE, longest // periods) + 1):
        start, end = _stretches(words[:-period] == words[period:])
        found.append(np.column_stack([start, end + period, np.full(len(start), period)]))
        found[-1] = found[-1][end + period - start >= max(least, periods * period)]
    scale, hashed = SMALLEST_SCALE, span_hasher(words)
    while periods * (scale + 1) <= longest:
        place, period = _proposals(words, hashed, np.concatenate(found), scale)
        if len(place):
            after = place + period
            right = _agreement(lambda n: hashed(place, place + n) == hashed(after, after + n), len(words) - after)
            left = _agreement(lambda n: hashed(place - n, place) == hashed(after - n, after), place)
            rows = np.column_stack([place - left, after + right, period])
            found.append(rows[rows[:, 1] - rows[:, 0] >= np.maximum(least, periods * period)])
        scale *= 2
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A run found at a multiple of its period is the same stretch again.
    first = np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)][:len(runs)]
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(periods: int, least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, offsets, parts, collapsed = [], [0], [], []
            for texts in slices(batch["text"]):
                hashes, first = texts.words()
                # A value that occurs nowhere else ends every text, so that no run leaves it.
                ends = mix(np.arange(1, len(texts) + 1, dtype=np.uint64) << np.uint64(40))
                words, first = np.insert(hashes, first[1:], ends), first + np.arange(len(first))
                runs = find_runs(words, int(np.diff(first).max()) - 1, periods, least)
                text = np.searchsorted(first, runs[:, 0], side="right") - 1
                again = np.zeros(len(words) + 1, np.int64)
                np.add.at(again, runs[:, 0] + runs[:, 2], 1)
                np.add.at(again, runs[:, 1], -1)
                stays = np.cumsum(again) == 0
                parts.append(np.column_stack([runs[:, 0] - first[text], runs[:, 1] - runs[:, 0], runs[:, 2]]))
                offsets += (offsets[-1] + np.searchsorted(text, np.arange(len(texts)), side="right")).tolist()
                n_words += (np.diff(first) - 1).tolist()
                for k in range(len(texts)):
                    own = texts.data[texts.offsets[k]:texts.offsets[k + 1]].tobytes().split()
                    if offsets[k - len(texts)] != offsets[k - len(texts) - 1]:
                        own = [own[i] for i in np.flatnonzero(stays[first[k]:first[k] + len(own)])]
                    collapsed.append(b" ".join(own))
            rows = np.concatenate(parts) if parts else np.zeros((0, 3), np.int64)
            fields = [pa.array(np.ascontiguousarray(rows[:, i])) for i in range(3)]
            columns = {name: batch[name] for name in batch.schema.names}
            columns |= {"text": pa.array(collapsed, pa.binary()).cast(pa.string()), "n_words": pa.array(n_words, pa.int64()),
                        "runs": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))}
            yield pa.RecordBatch.from_pydict(columns)

    return run


def collapse_runs(documents: DataFrame, periods: int = 4, least: int = 6) -> DataFrame:
    """Every document with its periodic runs, of which only the first period stays in the text.

    Words are what lies between ASCII blanks.  A run has `periods` (4 or more) times its smallest
    period or more and at least `least` words.  Returns all columns: ``text`` holds the words left,
    joined by one blank (a null text becomes empty), ``n_words`` counts them before, and ``runs`` lists
    start (word number), length and period, by start and period; both replace input columns of
    those names.  Rows are judged on their own, repeated ones and those without an id too.  An
    empty table gives an empty one.
    """
    if periods < 4:
        raise ValueError("runs of fewer than 4 periods are not found reliably")
    own = documents.drop("n_words", "runs")
    schema = own.withColumns({"n_words": F.lit(0).cast("long"), "runs": F.lit(None).cast(RUNS)}).schema
    return own.transform(map_arrow, _search(periods, least), schema)
