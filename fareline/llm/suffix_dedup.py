"""Find long passages that occur more than once, with a sparse suffix array.

Suffixes are kept only where the words themselves choose one: in every window of `length` words, at the lowest
eight-word hash of its first half.  Equal windows choose equal places, so a repeat shows up as two kept suffixes whose
first words (half a window) agree.  The suffixes are sorted once by the words ahead and once by the words behind them, and
neighbours are compared in both directions.  In a sorted list no other suffix agrees with more words than a neighbour does,
so the two orders tell how far any match of a suffix can reach to either side.  Mostly one neighbour reaches that far on
both sides, which settles the suffix; where none does, the windows within reach are matched one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fareline.llm.tables import keep, likely_in, map_arrow
from fareline.llm.text_arrays import lowest_in_window, slices, span_hashes, window_hashes

SELECTOR_WORDS = 8


def _suffixes(length: int):
    """Kept suffixes: (head, context, doc_id, start, count, behind).

    `head` hashes the first words, `context` all words of the `count` windows from `start` on that chose the suffix,
    which begins `behind` words after `start`.
    """
    head = length // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                words, first = texts.words()
                windows, _ = window_hashes(words, first, length)
                if not len(windows):
                    continue
                groups = np.zeros(len(words), np.uint64)
                at, hashes = window_hashes(words, first, SELECTOR_WORDS)
                groups[at] = hashes
                chosen = lowest_in_window(groups, windows, length - head + 1)
                begins = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
                start, at, count = windows[begins], chosen[begins], np.diff(np.r_[begins, len(windows)])
                text = np.searchsorted(first, start, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(span_hashes(words, at, at + head).view(np.int64)),
                     pa.array(span_hashes(words, start, start + count + length - 1).view(np.int64)),
                     batch["doc_id"].take(pa.array(text + texts.first)), pa.array((start - first[text]).astype(np.int32)),
                     pa.array(count.astype(np.int32)), pa.array((at - start).astype(np.int32))],
                    ["head", "context", "doc_id", "start", "count", "behind"])

    return run


def _word_codes(words: np.ndarray, places: np.ndarray, known: np.ndarray) -> pa.Array:
    """Eight bytes for each place of a row, zero where it is not known, as one binary value a row."""
    codes = np.where(known, words[np.clip(places, 0, len(words) - 1)], np.uint64(0))
    offsets = np.arange(len(codes) + 1, dtype=np.int32) * np.int32(8 * codes.shape[1])
    return pa.Array.from_buffers(pa.binary(), len(codes), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(codes))])


def _surroundings(length: int):
    """The suffixes listed in `suffixes` with the words ahead (after the head) and behind (nearest first)."""
    head = length // 2
    step = np.arange(length - head)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                words, first = texts.words()
                own = batch["suffixes"].slice(texts.first, len(texts))
                text = np.repeat(np.arange(len(texts)), np.diff(own.offsets.to_numpy()))
                listed = own.flatten()
                start, count, behind, context = (listed.field(name).to_numpy() for name in ("start", "count", "behind", "context"))
                begin = first[text] + start
                end = begin + count + length - 1
                fits = np.flatnonzero(end <= first[text + 1])  # rows that share a doc_id may hold other texts
                fits = fits[span_hashes(words, begin[fits], end[fits]).view(np.int64) == context[fits]]
                if not len(fits):
                    continue
                at = (begin + behind)[fits, None]
                yield pa.RecordBatch.from_arrays(
                    [listed.field(name).take(pa.array(fits)) for name in ("head", "context", "repeated")]
                    + [batch["doc_id"].take(pa.array(text[fits] + texts.first)), pa.array((start + behind)[fits].astype(np.int32)),
                       _word_codes(words, at + head + step, at + head + step < end[fits, None]),
                       _word_codes(words, at - 1 - step, at - 1 - step >= begin[fits, None])],
                    ["head", "context", "repeated", "doc_id", "at", "ahead", "behind"])

    return run


def _neighbours(length: int, order: str):
    """Compare sorted suffixes with the ones before and after them.

    Adds the furthest reach in the direction of `order` (`most_ahead` or `most_behind`) and the neighbour that has it.  The
    first and last suffix of a partition have a neighbour elsewhere, so theirs is all they have.
    """
    head, side = length // 2, length - length // 2

    def codes(rows: pa.RecordBatch, name: str) -> np.ndarray:
        return np.frombuffer(b"".join(rows[name].to_pylist()), np.uint64).reshape(-1, side)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, begun = None, False  # the last two suffixes so far, of which the second still lacks a neighbour
        for batch in chain(batches, [None]):
            rows = held if batch is None else batch
            if batch is not None and held is not None:
                rows = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            if rows is None or not rows.num_rows:
                continue
            context = rows["context"].to_numpy()
            rows = rows.filter(pa.array(np.r_[True, context[1:] != context[:-1]]))  # repeated rows of a document
            n = rows.num_rows
            same = np.diff(rows["head"].to_numpy()) == 0
            own, reach = {}, {}
            for name, base in (("ahead", head), ("behind", 0)):
                words = codes(rows, name)
                equal = np.logical_and.accumulate((words[1:] == words[:-1]) & (words[1:] != 0), axis=1).sum(axis=1)
                own[name] = base + (words != 0).sum(axis=1)
                reach[name] = np.r_[0, np.where(same, base + equal, 0), 0]
            rank = reach[order] * 2 * length + reach["behind" if order == "ahead" else "ahead"]
            after = rank[1:] > rank[:-1]
            link = np.arange(n) + after
            most = reach[order][link]
            if not begun:
                most[0] = own[order][0]
            if batch is None:
                most[-1] = own[order][-1]
            other = rows.select(["doc_id", "at"]).take(pa.array(np.clip(np.arange(n) + np.where(after, 1, -1), 0, n - 1)))
            match = pa.StructArray.from_arrays([pa.array(reach["ahead"][link].astype(np.int32)), pa.array(reach["behind"][link].astype(np.int32)),
                                                other["doc_id"], other["at"]], ["ahead", "behind", "doc_id", "at"])
            most, none = pa.array(most.astype(np.int32)), pa.array(np.zeros(n, np.int32))
            found = pa.RecordBatch.from_arrays(
                [*(rows[name] for name in ("head", "context", "repeated", "doc_id", "at")),
                 *((most, none) if order == "ahead" else (none, most)), match],
                ["head", "context", "repeated", "doc_id", "at", "most_ahead", "most_behind", "match"])
            done = n if batch is None else n - 1
            if done > begun:
                yield found.slice(int(begun), done - begun)
            held, begun = rows.slice(max(n - 2, 0)), begun or n > 1

    return run


def _matches_of_sorted(suffixes: DataFrame, length: int, kind: str) -> DataFrame:
    """Matches of suffixes in different surroundings: doc_id, start, n_words, other (doc_id, start)."""
    schema = (f"head long, context long, repeated boolean, doc_id {kind}, at int, most_ahead int, most_behind int, "
              f"match struct<ahead: int, behind: int, doc_id: {kind}, at: int>")
    ahead, behind = (
        suffixes.repartitionByRange(*by).sortWithinPartitions(*by).transform(map_arrow, _neighbours(length, by[1]), schema)
        for by in (("head", "ahead", "behind"), ("head", "behind", "ahead")))
    reached = keep(ahead.union(behind).groupBy("context").agg(
        *(F.first(name).alias(name) for name in ("head", "repeated", "doc_id", "at")),
        F.max("most_ahead").alias("most_ahead"), F.max("most_behind").alias("most_behind"), F.collect_list("match").alias("matches"))
        .filter(f"most_ahead + most_behind >= {length}")
        .withColumn("match", F.expr("get(filter(matches, m -> m.ahead = most_ahead AND m.behind = most_behind), 0)")).drop("matches"))
    settled = reached.filter("match IS NOT NULL AND NOT repeated").selectExpr(
        "doc_id", "at - most_behind AS start", "most_ahead + most_behind AS n_words",
        "struct(match.doc_id AS doc_id, match.at - most_behind AS start) AS other")

    open_heads = reached.filter("match IS NULL AND NOT repeated").select("head").distinct()
    side = length - length // 2
    windows = keep(
        reached.join(open_heads, "head").select("context", "most_ahead", "most_behind")
        .join(suffixes.dropDuplicates(["context"]), "context")
        .withColumn("back", F.explode(F.expr(f"sequence({length} - most_ahead, most_behind)")))
        .selectExpr(f"xxhash64(head, back, substring(behind, 1, 8 * back), substring(ahead, 1, 8 * ({side} - back))) AS window",
                    "repeated", "doc_id", "at - back AS start"))
    place = F.struct("doc_id", "start")
    shared = windows.groupBy("window").agg(F.min(place).alias("low"), F.max(place).alias("high")).filter("low != high")
    single = (windows.filter("NOT repeated").join(shared, "window")
              .select("doc_id", "start", F.lit(length).alias("n_words"), F.when(place == F.col("low"), F.col("high")).otherwise(F.col("low")).alias("other")))
    return settled.union(single)


def repeated_passages(documents: DataFrame, length: int = 50) -> DataFrame:
    """Passages of at least ``length`` words that occur again: doc_id, start, n_words, other_id, other_start.

    Places count words from 0; overlapping matches of a document are joined into one row that
    names the place of its first match elsewhere.  ``length`` must be 16 or more.  Null and
    short texts have no passages, rows without a doc_id take no part, repeated rows repeat each
    other, other columns are not read, and an empty table gives an empty result.
    """
    own = documents.select("doc_id", "text").filter("doc_id IS NOT NULL")
    kind = own.schema["doc_id"].dataType.simpleString()
    suffixes = keep(own.transform(map_arrow, _suffixes(length), f"head long, context long, doc_id {kind}, start int, count int, behind int"))
    heads = keep(suffixes.groupBy("head").agg(F.count("*").alias("n"), F.min("context").alias("low"), F.max("context").alias("high"))
                 .filter("n > 1").select("head", (F.col("low") != F.col("high")).alias("varied")))

    # Suffixes in equal surroundings repeat each other there, and one of them stands for all in the comparison with others.
    place = F.struct("doc_id", "start", "count", "behind")
    contexts = keep(likely_in(suffixes, heads, "head").groupBy("head", "context")
                    .agg(F.count("*").alias("n"), F.min(place).alias("low"), F.max(place).alias("high"))
                    .join(heads, "head").filter("varied OR n > 1"))
    alike = suffixes.join(contexts.filter("n > 1").select("context", "low", "high"), "context").select(
        "doc_id", "start", (F.col("count") + length - 1).alias("n_words"),
        F.when(F.struct("doc_id", "start") == F.struct("low.doc_id", "low.start"), F.struct("high.doc_id", "high.start"))
        .otherwise(F.struct("low.doc_id", "low.start")).alias("other"))

    listed = keep(contexts.filter("varied").select("low.*", "head", "context", (F.col("n") > 1).alias("repeated"))
                  .groupBy("doc_id").agg(F.collect_list(F.struct("start", "count", "behind", "head", "context", "repeated")).alias("suffixes")))
    different = keep(likely_in(own, listed, "doc_id").join(listed, "doc_id").transform(
        map_arrow, _surroundings(length), f"head long, context long, repeated boolean, doc_id {kind}, at int, ahead binary, behind binary"))
    matches = alike.union(_matches_of_sorted(different, length, kind)).select(
        "doc_id", "start", "n_words", F.col("other.doc_id").alias("other_id"), F.col("other.start").alias("other_start"))

    by_place = Window.partitionBy("doc_id").orderBy("start", F.desc("n_words"), "other_id", "other_start")
    reached = F.max(F.col("start") + F.col("n_words")).over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    return (matches.withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
            .withColumn("passage", F.sum("opens").over(by_place.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "passage")
            .agg(F.min("start").alias("start"), F.max(F.col("start") + F.col("n_words")).alias("end"),
                 F.min(F.struct("start", "other_id", "other_start")).alias("o"))
            .select("doc_id", "start", (F.col("end") - F.col("start")).alias("n_words"), "o.other_id", "o.other_start"))
