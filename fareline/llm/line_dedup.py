"""Drop lines that many documents share, such as navigation, licences and footers.

Lines are exploded to 64-bit hashes of their normalised form (blanks stripped at both ends,
A-Z lower-cased), documents are counted per hash, and every document is put together again
from its remaining lines in their order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.tables import keep, left_join, map_arrow
from fareline.llm.text_arrays import Texts, slices, span_hashes


def _line_keys(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(keys, first): a hash for every line, 0 for blank ones, and each text's first line number."""
    breaks = np.flatnonzero(texts.data == 10)
    first = np.searchsorted(breaks, texts.offsets) + np.arange(len(texts) + 1)
    starts = np.empty(len(breaks) + len(texts), np.int64)
    is_first = np.zeros(len(starts), bool)
    is_first[first[:-1]] = True
    starts[is_first], starts[~is_first] = texts.offsets[:-1], breaks + 1
    begin, end, _ = texts.word_bounds()
    low = np.searchsorted(begin, starts)
    high = np.r_[low[1:], len(begin)]
    keys, filled = np.zeros(len(starts), np.uint64), high > low
    keys[filled] = span_hashes(texts.codes(True), begin[low[filled]], end[high[filled] - 1]) | np.uint64(1)
    return keys, first


def _explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, line) once for every different filled line of a text."""
    for batch in batches:
        for texts in slices(batch["text"]):
            keys, first = _line_keys(texts)
            row = np.repeat(np.arange(len(texts)), np.diff(first))
            order = np.lexsort((keys, row))
            keys, row = keys[order], row[order]
            once = keys != 0
            once[1:] &= (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(row[once] + texts.first)), pa.array(keys[once].view(np.int64))], ["doc_id", "line"])


def _reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by its lines that are not among its dropped hashes."""
    for batch in batches:
        n_lines, n_dropped, kept = [], [], []
        for texts in slices(batch["text"]):
            keys, first = _line_keys(texts)
            for k in range(len(texts)):
                row, own = texts.first + k, keys[first[k]:first[k + 1]]
                text, frequent = batch["text"][row].as_py(), batch["lines"][row].values
                stays = np.ones(len(own), bool)
                # A null text has no such line itself, but another row with its doc_id may.
                if frequent is not None and text is not None:
                    stays = ~np.isin(own, frequent.to_numpy(zero_copy_only=False).view(np.uint64))
                    text = "\n".join(line for line, stay in zip(text.split("\n"), stays, strict=True) if stay)
                n_lines.append(len(own))
                n_dropped.append(int(len(own) - stays.sum()))
                kept.append(text)
        columns = {name: batch[name] for name in batch.schema.names if name != "lines"}
        columns |= {"text": pa.array(kept, pa.string()), "n_lines": pa.array(n_lines, pa.int64()),
                    "n_dropped": pa.array(n_dropped, pa.int64())}
        yield pa.RecordBatch.from_pydict(columns)


def _held_by(lines: DataFrame, min_documents: int) -> DataFrame:
    """Lines that at least so many different doc_ids hold."""
    return lines.distinct().groupBy("line").count().filter(F.col("count") >= min_documents).select("line")


def drop_frequent_lines(documents: DataFrame, min_documents: int = 10, groups: DataFrame | None = None) -> DataFrame:
    """Every document without the lines that at least ``min_documents`` documents hold.

    ``groups`` (doc_id, component_id) may name the group of copies that each document belongs to.  A group
    then counts as one document, so that a text does not lose its lines only because it has many copies.

    Returns all columns, ``text`` replaced, with ``n_lines`` (before dropping) and
    ``n_dropped``, which replace input columns of those names.  Blank lines always stay.  A
    null text stays null and counts as one blank line.  Rows that share a doc_id are one
    document; all of them are returned.  An empty table gives an empty one.
    """
    columns = [c for c in documents.columns if c not in ("n_lines", "n_dropped", "lines")]
    documents = documents.select(*columns, *(F.col("lines").alias("_lines") for c in documents.columns if c == "lines"))
    own = documents.select("doc_id", "text")
    exploded = own.transform(map_arrow, _explode, own.select("doc_id", F.lit(0).cast("long").alias("line")).schema)
    # As a table of its own it can be broadcast if small, and joined with a very frequent line split up if not.
    frequent = keep(_held_by(exploded, min_documents))
    if groups is not None:
        group_of = groups.select("doc_id", "component_id").distinct()
        held = left_join(exploded.join(frequent, "line"), group_of, "doc_id").select(F.col("component_id").alias("doc_id"), "line")
        frequent = keep(_held_by(held, min_documents))
    dropped = exploded.join(frequent, "line").groupBy("doc_id").agg(F.collect_set("line").alias("lines"))
    joined = left_join(documents, dropped, "doc_id")
    schema = joined.drop("lines").withColumns({"n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long")}).schema
    result = joined.transform(map_arrow, _reassemble, schema)
    return result.withColumnRenamed("_lines", "lines")
