"""Remove passages that an earlier document holds as well, by seeding and extending matches.

Every window of `length` words has an anchor: the five-word group in it with the lowest hash.
Equal windows have equal anchors, so two documents can only share a window where they share
an anchor (the seed).  Neighbouring windows with one anchor form a run.  Where all documents
hold an anchor within the same run, the match extends over the whole run at once; where
their surroundings differ, it extends as far as single windows still agree.  Touching
matches together are the maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.tables import keep, left_join, map_arrow
from fareline.llm.text_arrays import lowest_in_window, slices, span_hashes, window_hashes

ANCHOR_WORDS = 5


def _runs(length: int):
    """Runs of windows that share an anchor: (anchor, run, doc_id, first window, number of windows)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                words, first = texts.words()
                windows, _ = window_hashes(words, first, length)
                if not len(windows):
                    continue
                groups = np.zeros(len(words), np.uint64)
                at, hashes = window_hashes(words, first, ANCHOR_WORDS)
                groups[at] = hashes
                anchor = lowest_in_window(groups, windows, length - ANCHOR_WORDS + 1)
                begins = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (windows[1:] != windows[:-1] + 1)])
                count = np.diff(np.r_[begins, len(windows)])
                start = windows[begins]
                text = np.searchsorted(first, start, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(groups[anchor[begins]].view(np.int64)),
                     pa.array(span_hashes(words, start, start + count + length - 1).view(np.int64)),
                     batch["doc_id"].take(pa.array(text + texts.first)),
                     pa.array((start - first[text]).astype(np.int32)), pa.array(count.astype(np.int32))],
                    ["anchor", "run", "doc_id", "start", "count"])

    return run


def _windows(length: int):
    """Hashes of the single windows in the runs listed in `spans`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                words, first = texts.words()
                own = batch["spans"].slice(texts.first, len(texts))
                text = np.repeat(np.arange(len(texts)), np.diff(own.offsets.to_numpy()))
                spans = own.flatten()
                start, count = (spans.field(name).to_numpy() for name in ("start", "count"))
                place = np.repeat(start - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
                text = np.repeat(text, count)
                at = first[text] + place
                fits = at + length <= first[text + 1]
                text, place, at = text[fits], place[fits], at[fits]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(span_hashes(words, at, at + length).view(np.int64)), batch["doc_id"].take(pa.array(text + texts.first)),
                     pa.array(place.astype(np.int32))], ["window", "doc_id", "start"])

    return run


def _cut(length: int):
    """Take the words under the matched windows out of each text, with the blanks that follow them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for texts in slices(batch["text"]):
                begin, _, first = texts.word_bounds()
                for k in range(len(texts)):
                    row, n = texts.first + k, int(first[k + 1] - first[k])
                    spans, text, gone = batch["spans"][row].values, batch["text"][row].as_py(), np.zeros(n + 1, bool)
                    if spans is not None:
                        start, count = (spans.field(name).to_numpy() for name in ("start", "count"))
                        change = np.zeros(n + 1, np.int64)
                        np.add.at(change, np.minimum(start, n), 1)
                        np.add.at(change, np.minimum(start + count + length - 1, n), -1)
                        gone = np.cumsum(change) > 0
                        edges = np.flatnonzero(np.diff(np.r_[False, gone[:n], False]))
                        at = np.r_[begin[first[k]:first[k + 1]], texts.offsets[k + 1]][edges]
                        bounds = np.r_[texts.offsets[k], at, texts.offsets[k + 1]]
                        text = b"".join(texts.data[a:b].tobytes() for a, b in zip(bounds[::2], bounds[1::2], strict=True)).decode()
                    n_words.append(n)
                    n_removed.append(int(gone[:n].sum()))
                    kept.append(text)
            columns = {name: batch[name] for name in batch.schema.names if name != "spans"}
            columns |= {"text": pa.array(kept, pa.string()), "n_words": pa.array(n_words, pa.int64()),
                        "n_removed": pa.array(n_removed, pa.int64())}
            yield pa.RecordBatch.from_pydict(columns)

    return run


def _spans(matches: DataFrame) -> DataFrame:
    return matches.groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("spans"))


def remove_repeated_passages(documents: DataFrame, length: int = 13) -> DataFrame:
    """Every document without the words of windows that a document with a smaller doc_id holds.

    A window is ``length`` consecutive words; windows are judged on the input texts.  Returns
    all columns, ``text`` replaced (other words keep their blanks), with ``n_words`` (before)
    and ``n_removed``, which replace input columns of those names.  A null text stays null and
    has no words.  Rows that share a doc_id count as one document and should hold one text; a
    null doc_id is in no order, so such rows stay whole.  An empty table gives an empty one.
    """
    columns = [c for c in documents.columns if c not in ("n_words", "n_removed", "spans")]
    documents = documents.select(*columns, *(F.col("spans").alias("_spans") for c in documents.columns if c == "spans"))
    own = documents.select("doc_id", "text").filter("doc_id IS NOT NULL")
    kind = own.schema["doc_id"].dataType.simpleString()
    runs = own.transform(map_arrow, _runs(length), f"anchor long, run long, doc_id {kind}, start int, count int")

    seeds = keep(runs.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
                                            F.min("run").alias("low"), F.max("run").alias("high"))
                 .filter("first < last").select("anchor", "first", (F.col("low") != F.col("high")).alias("varied")))
    seeded = keep(runs.join(seeds, "anchor").filter("varied OR doc_id > first").select("doc_id", "start", "count", "varied"))

    windows = keep(own.join(_spans(seeded.filter("varied")), "doc_id")
                   .transform(map_arrow, _windows(length), f"window long, doc_id {kind}, start int"))
    first = keep(windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                 .filter("first < last").select("window", "first"))
    extended = windows.join(first, "window").filter("doc_id > first").select("doc_id", "start", F.lit(1).alias("count"))

    matches = keep(_spans(seeded.filter("NOT varied").select("doc_id", "start", "count").union(extended)))
    joined = left_join(documents, matches, "doc_id")
    schema = joined.drop("spans").withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    return joined.transform(map_arrow, _cut(length), schema).withColumnRenamed("_spans", "spans")
