"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

Each document's shingle set is sketched by the smallest hash under many hash functions,
stored as a leading-zero count with ten mantissa bits (16 bits each).  Documents that agree in a band of
such registers meet in a bucket, where each is compared with one leading document.  The
share of registers that are equal in their last byte, corrected for those that agree by chance, tells which are
related to it.
The others are dealt into smaller buckets by further registers and get new leaders, until none is left.
What hangs together is then compared exactly, on whole shingle sets, in blocks of
bounded size; only links that hold there count.

One register per hash function replaces one per hash bucket, because most texts have fewer
shingles than buckets and would leave them empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.components import components
from fareline.llm.tables import keep, left_join, likely_in, map_arrow
from fareline.llm.text_arrays import mix, slices, span_hashes, window_hashes

BANDS, BAND_ROWS, MANTISSA_BITS = 45, 5, 10
BLOCK_DOCUMENTS = 512
TASK_DOCUMENTS = 2048
RELATED = 0.5
BATCH_BYTES = 4 << 20  # shingle sets that leave a task together
FURTHER = 32  # registers that a bucket can be split by in one turn
_FACTORS = np.random.Generator(np.random.PCG64(5)).integers(1, 1 << 63, BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _shingle_sets(batch: pa.RecordBatch, words_each: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted hashes of the different shingles); shorter texts are one shingle, wordless ones none."""
    for texts in slices(batch["text"]):
        words, first = texts.words(fold_case=True)
        at, hashes = window_hashes(words, first, words_each)
        cuts = np.searchsorted(at, first)
        for k in range(len(texts)):
            own = hashes[cuts[k]:cuts[k + 1]]
            if not len(own) and first[k + 1] > first[k]:
                own = span_hashes(words, first[k:k + 1], first[k + 1:k + 2])
            yield texts.first + k, np.unique(own)


def registers(shingles: np.ndarray) -> np.ndarray:
    """Exponent (which is the leading-zero count) and first mantissa bits of the smallest hash per function."""
    lowest = np.full(len(_FACTORS), ~np.uint64(0))
    for k in range(0, len(shingles), 1024):
        np.minimum(lowest, (shingles[k:k + 1024, None] * _FACTORS).min(axis=0), out=lowest)
    return ((lowest.astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)) & np.uint64(0xFFFF)).astype(np.uint16)


def estimated_similarity(one: np.ndarray, other: np.ndarray, n_one: np.ndarray, n_other: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of equal registers, less what independent ones share.

    Two smallest hashes of n and m shingles have the same exponent by chance with the summed
    product of their chances for each exponent, and then the same mantissa bits once in 2**bits.
    Of registers given by their last bytes only, different ones agree once in 256.
    """
    edges = 2.0 ** -np.arange(0, 65)
    chance = [(1 - edges[1:]) ** n[:, None] - (1 - edges[:-1]) ** n[:, None] for n in (n_one, n_other)]
    by_chance = (chance[0] * chance[1]).sum(axis=1) / 2 ** MANTISSA_BITS
    if one.dtype == np.uint8:
        by_chance += (1 - by_chance) / 256
    return ((one == other).mean(axis=1) - by_chance) / (1 - by_chance)


def _sketch(words_each: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, sets, firsts, lasts = [], [], [], []
            for _, shingles in _shingle_sets(batch, words_each):
                counts.append(len(shingles))
                sets.append(int(span_hashes(shingles, np.array([0]), np.array([len(shingles)])).view(np.int64)[0]))
                own = registers(shingles) if len(shingles) else None
                firsts.append(None if own is None else (own >> 8).astype(np.uint8).tobytes())
                lasts.append(None if own is None else own.astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64()), pa.array(sets, pa.int64()), pa.array(firsts, pa.binary()),
                                              pa.array(lasts, pa.binary())], ["doc_id", "n_shingles", "shingle_set", "first_bytes", "last_bytes"])

    return run


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(band, doc_id): a hash of each band's registers and the band's number."""
    weights = mix(np.arange(1, BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        if len(batch):
            first, last = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).astype(np.uint64) for c in ("first_bytes", "last_bytes"))
            values = (first << np.uint64(8) | last).reshape(len(batch), BANDS, BAND_ROWS)
            keys = mix((mix(values + np.uint64(1)) * weights).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), batch["doc_id"].take(
                pa.array(np.repeat(np.arange(len(batch)), BANDS)))], ["band", "doc_id"])


def _compare(turn: int):
    """(a, b, related, further): whether two sketches are related, and the registers of `a` to split buckets by."""
    first = turn * FURTHER % (BANDS * BAND_ROWS - FURTHER)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                one, other = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(len(batch), -1) for c in ("last_bytes", "b_last_bytes"))
                related = estimated_similarity(one, other, batch["n_shingles"].to_numpy(), batch["b_n_shingles"].to_numpy()) >= RELATED
                further = [None if known else row.tobytes() for known, row in zip(related, one[:, first:first + FURTHER], strict=True)]
                yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(related), pa.array(further, pa.binary())],
                                                 ["a", "b", "related", "further"])

    return run


def _candidates(classes: DataFrame) -> DataFrame:
    """Pairs (a, b) of related documents, through which those that share a bucket hang together.

    A document unrelated to its bucket's leader stays with those that agree with it in one more register.
    Every fourth bucket is split twice, by different registers: a pair at 80 % then shares as many buckets
    after a turn as before it, on average, while unrelated documents share ever fewer.
    """
    sketch = classes.select("doc_id", "n_shingles", "last_bytes")
    others = sketch.select(F.col("doc_id").alias("b"), F.col("n_shingles").alias("b_n_shingles"), F.col("last_bytes").alias("b_last_bytes"))
    pool = classes.select("doc_id", "first_bytes", "last_bytes").transform(map_arrow, _bands, "band long, doc_id long")

    def narrower(bits: int) -> Column:
        place = F.pmod(F.shiftright("band", bits), F.lit(FURTHER)).cast("int")
        return F.xxhash64("band", place, F.substring("further", place + 1, F.lit(1)))

    related, turn = None, 0
    while turn == 0 or not pool.isEmpty():
        leaders = (pool.groupBy("band").agg(F.min_by("doc_id", F.xxhash64("doc_id", F.lit(turn))).alias("b"), F.count("*").alias("n"))
                   .filter("n > 1").select("band", "b"))
        met = keep(pool.join(leaders, "band").filter("doc_id <> b").select("band", F.col("doc_id").alias("a"), "b"))
        judged = keep(met.select("a", "b").distinct().join(sketch.withColumnRenamed("doc_id", "a"), "a").join(others, "b")
                      .transform(map_arrow, _compare(turn), "a long, b long, related boolean, further binary"))
        found = judged.filter("related").select("a", "b")
        related = found if related is None else related.union(found)
        bands = F.when(F.pmod(F.shiftright("band", 20), F.lit(4)) == 0, F.array(narrower(5), narrower(10))).otherwise(F.array(narrower(5)))
        pool = keep(met.join(judged.filter("NOT related"), ["a", "b"]).select(F.explode(bands).alias("band"), F.col("a").alias("doc_id")))
        turn += 1
    return related


def _sets(words_each: int):
    """Add each document's shingle set, once for every pair of blocks that it takes part in."""

    def placed(batch: pa.RecordBatch, rows: list[int], low: list[int], high: list[int], sets: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [*(batch[c].take(pa.array(rows, pa.int64())) for c in ("doc_id", "cluster", "block")), pa.array(low, pa.int64()),
             pa.array(high, pa.int64()), pa.array(sets, pa.binary())], ["doc_id", "cluster", "block", "low", "high", "shingles"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sets, low, high, held = [], [], [], [], 0
            blocks, own = batch["blocks"].to_pylist(), batch["block"].to_pylist()
            for row, shingles in _shingle_sets(batch, words_each):
                data = shingles.tobytes()
                for other in range(blocks[row]):
                    rows.append(row)
                    sets.append(data)
                    low.append(min(own[row], other))
                    high.append(max(own[row], other))
                    held += len(data)
                    if held > BATCH_BYTES:
                        yield placed(batch, rows, low, high, sets)
                        rows, sets, low, high, held = [], [], [], [], 0
            yield placed(batch, rows, low, high, sets)

    return run


def links_among(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Pairs (i, j) that connect all sets whose similarity is at least `percent`, without needless ones."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    values, which = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(n), sizes)
    common = np.bincount(which) > 1
    column = np.cumsum(common) - 1
    use = common[which]
    owner, column = owner[use], column[which[use]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((n, n), np.float32)
    width = 4096
    for start in range(0, int(common.sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        held = np.zeros((n, width), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        both += held @ held.T
    similar = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
    unseen = np.ones(n, bool)
    while unseen.any():
        front = [int(unseen.argmax())]
        unseen[front[0]] = False
        while front:
            i = front.pop()
            found = np.flatnonzero(similar[i] & unseen)
            unseen[found] = False
            front += found.tolist()
            yield from ((i, int(j)) for j in found)


def _link(percent: int):
    def run(table: pa.Table) -> pa.Table:
        keys = np.stack([table[c].to_numpy() for c in ("low", "high")])
        clusters = np.unique(table["cluster"].to_numpy(), return_inverse=True)[1]
        order = np.lexsort((*keys, clusters))
        keys = np.vstack([keys, clusters])[:, order]
        cuts = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0), True])
        docs, sets, one, other = table["doc_id"].to_numpy(), table["shingles"], [], []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            rows = order[a:b]
            for i, j in links_among([np.frombuffer(sets[int(r)].as_py(), np.uint64) for r in rows], percent):
                one.append(docs[rows[i]])
                other.append(docs[rows[j]])
        return pa.table({"a": pa.array(one, pa.int64()), "b": pa.array(other, pa.int64())})

    return run


def near_duplicates(documents: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept (whether it is its component's first document).

    Documents are linked where at least ``percent`` of the union of their shingle sets is
    common; A-Z count as a-z.  component_id is the smallest doc_id (a long) reachable over links.
    Texts shorter than a shingle are one shingle; null and wordless texts link with nothing.
    Rows that share a doc_id fall into one component, a null doc_id is its own, other columns are not
    read, and an empty table gives an empty result.

    Candidates are found by chance, and nearly always: of 200 pairs at 83 % among 20,000 documents that are
    all similar at 33 %, none was missed, nor of 200 pairs at 80 % among 5,000.
    """
    own = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = keep(own.transform(map_arrow, _sketch(words_each), "doc_id long, n_shingles long, shingle_set long, first_bytes binary, last_bytes binary"))
    filled = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    # Documents with equal sets are one from here on: the first of them.
    classes = keep(filled.groupBy("shingle_set", "n_shingles").agg(
        F.min_by("first_bytes", "doc_id").alias("first_bytes"), F.min_by("last_bytes", "doc_id").alias("last_bytes"), F.min("doc_id").alias("doc_id")))

    clusters = keep(components(_candidates(classes)).withColumnRenamed("node", "doc_id").withColumnRenamed("component", "cluster"))
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).alias("blocks"))
    members = clusters.join(sizes, "cluster").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
    tasks = max(1, clusters.count() // TASK_DOCUMENTS)
    links = (likely_in(own, clusters, "doc_id").join(members, "doc_id").transform(
        map_arrow,
        _sets(words_each), "doc_id long, cluster long, block long, low long, high long, shingles binary")
        .groupBy(F.when(F.col("low") == F.col("high"), F.pmod(F.xxhash64("cluster", "low"), F.lit(tasks)))
                 .otherwise(F.xxhash64("cluster", "low", "high")).alias("task"))
        .applyInArrow(_link(percent), "a long, b long"))

    groups = components(links).withColumnRenamed("node", "first")
    named = left_join(classes.select("shingle_set", "n_shingles", F.col("doc_id").alias("first")), groups, "first")
    named = named.select("shingle_set", "n_shingles", F.coalesce("component", "first").alias("component_id"))
    return (sketches.drop("first_bytes", "last_bytes").join(named, ["shingle_set", "n_shingles"], "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))
