"""Language identification with hyperdimensional profiles.

Every letter owns a random vector of +1 and -1.  Three consecutive letters are bound into one
vector (shifted by their place, then multiplied), a text bundles the vectors of all its
trigrams by adding them, and a language's prototype bundles its training texts.  A document
gets the language whose prototype has the largest cosine with it, after the mean of all
prototypes, which says nothing about the language, is taken off both sides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.tables import map_arrow
from fareline.llm.text_arrays import Texts, slices

DIMENSIONS = 1024
UNKNOWN = "und"
MAX_LANGUAGES = 10_000


@cache
def _letter_table() -> np.ndarray:
    """Lower-case code point for each letter, 0 for everything else."""
    letters = np.zeros(0x110000, np.int64)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            letters[code] = ord(char.lower()[0])
    return letters


@cache
def _letter_vector(letter: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64([17, letter])).integers(0, 2, DIMENSIONS, dtype=np.int8) * 2 - 1


def _trigram_vectors(trigrams: np.ndarray) -> np.ndarray:
    """One row of +1 and -1 per trigram of letters packed into 21 bits each."""
    bound = np.ones((len(trigrams), DIMENSIONS), np.int8)
    for place in range(3):
        letters, which = np.unique((trigrams >> (21 * place)) & 0x1FFFFF, return_inverse=True)
        bound *= np.stack([np.roll(_letter_vector(int(x)), place) for x in letters])[which]
    return bound


def _trigrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(trigrams, text of each); a run of non-letters and either end of a text count as letter 0."""
    marks = texts.offsets + np.arange(len(texts) + 1)
    data = np.insert(texts.data, texts.offsets, 32)
    char_of = np.cumsum((data & 0xC0) != 0x80) - 1
    codes = _letter_table()[np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)]
    stays = codes != 0
    stays[1:] |= codes[:-1] != 0
    stays[0] = True
    edges = np.cumsum(stays)[char_of[marks]] - 1
    codes = codes[stays]
    sizes = np.maximum(np.diff(edges) - 1, 0)
    text = np.repeat(np.arange(len(texts)), sizes)
    start = np.repeat(edges[:-1] - np.r_[0, np.cumsum(sizes)[:-1]], sizes) + np.arange(len(text))
    return codes[start] | codes[start + 1] << 21 | codes[start + 2] << 42, text


def _bundles(trigrams: np.ndarray, owner: np.ndarray, owners: int) -> np.ndarray:
    """Sum of the trigram vectors of each owner."""
    if not len(trigrams):
        return np.zeros((owners, DIMENSIONS), np.float32)
    kinds, which = np.unique(trigrams, return_inverse=True)
    pairs, counts = np.unique(owner * len(kinds) + which, return_counts=True)
    vectors = _trigram_vectors(kinds).astype(np.float32)
    sums = np.zeros((owners, DIMENSIONS), np.float32)
    cuts = np.searchsorted(pairs, np.arange(owners + 1) * len(kinds))
    for k in range(owners):
        own = slice(cuts[k], cuts[k + 1])
        sums[k] = counts[own].astype(np.float32) @ vectors[pairs[own] - k * len(kinds)]
    return sums


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One bundle per language of a partition."""
    totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(DIMENSIONS))
    for batch in batches:
        labels = np.array(batch["lang"].to_pylist(), dtype=object)
        for texts in slices(batch["text"]):
            names, which = np.unique(labels[texts.first:texts.first + len(texts)].astype(str), return_inverse=True)
            trigrams, text = _trigrams(texts)
            for name, vector in zip(names, _bundles(trigrams, which[text], len(names)), strict=True):
                totals[str(name)] += vector
    yield pa.RecordBatch.from_pydict({"lang": pa.array(list(totals), pa.string()),
                                      "bundle": pa.array([list(v) for v in totals.values()], pa.list_(pa.float64()))})


def learn_prototypes(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Bundle of all texts of each language (columns text, lang; rows with a null are skipped).

    Only the prototypes, one vector per language, reach the driver; more than MAX_LANGUAGES
    labels raise an error.
    """
    bundles = (labelled.select("text", "lang").dropna().transform(map_arrow, _learn, "lang string, bundle array<double>")
               .select("lang", F.posexplode("bundle").alias("place", "value"))
               .groupBy("lang", "place").agg(F.sum("value").alias("value"))
               .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "value")))["value"].alias("bundle")))
    rows = bundles.limit(MAX_LANGUAGES + 1).collect()
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} different language labels")
    return {row["lang"]: np.array(row["bundle"]) for row in sorted(rows) if any(row["bundle"])}


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def identify_languages(documents: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """All columns plus lang_pred and score (0 to 1: the cosine, negative ones as 0).

    lang_pred is ``und`` with score 0 for a null text, one without a letter, or without any
    prototype.  Ties go to the first language in text order.  Input columns named lang_pred
    or score are replaced.
    """
    names = sorted(prototypes)
    units = _unit(np.stack([prototypes[n] for n in names])) if names else np.zeros((0, DIMENSIONS))
    middle = units.mean(axis=0) if len(names) > 1 else np.zeros(DIMENSIONS)
    profiles = _unit(units - middle)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, scores = [], []
            for texts in slices(batch["text"]):
                trigrams, text = _trigrams(texts)
                lettered = np.bincount(text, minlength=len(texts)) > 0
                if not names:
                    lettered[:] = False
                cosines = _unit(_unit(_bundles(trigrams, text, len(texts))) - middle) @ profiles.T if names else np.zeros((len(texts), 1))
                best = cosines.argmax(axis=1)
                found += [names[b] if ok else UNKNOWN for b, ok in zip(best, lettered, strict=True)]
                scores.append(np.where(lettered, np.clip(cosines.max(axis=1), 0, 1), 0.0))
            columns = {name: batch[name] for name in batch.schema.names}
            columns |= {"lang_pred": pa.array(found, pa.string()), "score": pa.array(np.concatenate([*scores, []]), pa.float64())}
            yield pa.RecordBatch.from_pydict(columns)

    documents = documents.drop("lang_pred", "score")
    schema = documents.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return documents.transform(map_arrow, predict, schema)


def held_out(doc_id: Column) -> Column:
    """The fixed third of all documents that prototypes never learn from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1
