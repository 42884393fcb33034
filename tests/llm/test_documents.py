"""Document operators against plain versions, on small made-up texts with odd rows among them."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fareline.llm import (language, line_dedup, near_dedup, packing, piece_sampling, quality, queries, substring_dedup,
                          suffix_dedup)
from tests.llm import plain

SCHEMA = "doc_id long, text string, lang string, n_lines string, spans string"


def made_up_texts():
    """Invented words: copies, edited copies, shared lines and passages, and odd texts."""
    pick = random.Random(3)
    vocabulary = ["".join(pick.choices("abcdefghijklmnopqrstuvwxyzéß", k=pick.randint(1, 9))) for _ in range(400)]

    def prose(n):
        return " ".join(pick.choices(vocabulary, k=n))

    texts = {}
    passage, original = prose(70), prose(200)
    for i in range(60):
        lines = [prose(pick.randint(1, 60)) for _ in range(pick.randint(1, 5))]
        if i % 3 == 0:
            lines.insert(pick.randint(0, len(lines)), "  Shared LINE of many " + "\t" * (i % 2))
        if i % 7 == 0:
            lines.append(passage if i % 2 else passage.upper())
        texts[i] = "\n".join(lines)
    for i in range(60, 90):
        words = original.split()
        for _ in range(i - 60):
            words[pick.randrange(len(words))] = prose(1)
        texts[i] = " ".join(words)
    texts |= {90: original, 91: original, 92: None, 93: "", 94: " \n\t ", 95: "one", 96: "ONE", 97: "a b", 98: "a b a b a b a b a b a b a b a b",
              99: prose(6000), 100: "x" * 5000, 101: "é# $ <|endoftext|> \u00a0 \u2003 b", 102: "\n\n", 103: "漢字 ▁ \U0001f600"}
    return texts


TEXTS = made_up_texts()


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en" if i % 2 else None, "own", "own") for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_measurements(documents, nothing):
    rows = quality.ledger(documents).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows} == {
        i: plain.measure(t) for i, t in TEXTS.items()}
    assert quality.ledger(nothing).count() == 0


def test_quality_policies_and_ablation(documents):
    ledger = quality.ledger(documents)
    names = quality.POLICIES["base"]
    rows = ledger.withColumn("kept", quality.passes(names)).collect()
    few = {r.doc_id for r in rows if r.n_words < 10}
    repeated = {r.doc_id for r in rows if 100 * r.n_repeat_words > 20 * r.n_words}
    assert {r.doc_id for r in rows if not r.kept} == few | repeated
    found = {r.rule: (r.n_failed, r.n_only) for r in quality.ablation(ledger, names).collect()}
    assert found == {"too_few_words": (len(few), len(few - repeated)), "repeated_words": (len(repeated), len(repeated - few))}


def test_shared_lines_go(documents, nothing):
    result = line_dedup.drop_frequent_lines(documents, 10)
    assert result.columns == ["doc_id", "text", "lang", "spans", "n_lines", "n_dropped"]
    rows = result.collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text or "") for r in rows} == plain.drop_lines(TEXTS, 10)
    assert sum(r.n_dropped for r in rows) >= 20
    assert next(r.text for r in rows if r.doc_id == 92) is None
    assert line_dedup.drop_frequent_lines(nothing).count() == 0


def test_repeated_rows_are_one_holder_of_their_lines(spark):
    repeated = spark.createDataFrame([(1, "one line\nanother")] * 10, "doc_id long, text string")
    assert [(r.n_dropped, r.text) for r in line_dedup.drop_frequent_lines(repeated).collect()] == [(0, "one line\nanother")] * 10


def test_null_text_beside_a_text_with_a_frequent_line(spark):
    rows = [(i, f"often\nown {i}") for i in range(10)] + [(3, None), (None, None), (None, "often")]
    found = line_dedup.drop_frequent_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or -1, r.n_lines, r.n_dropped, r.text) for r in found if not (r.text or "").startswith("own")) == [(-1, 1, 0, None), (-1, 1, 1, ""), (3, 1, 0, None)]


@pytest.mark.parametrize("words_each", [2, 5])
def test_near_duplicates(documents, nothing, words_each):
    rows = near_dedup.near_duplicates(documents, words_each).collect()
    expected = plain.near_duplicates(TEXTS, words_each)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    assert sum(i != c for i, (_, c) in expected.items()) >= 8  # the made-up copies
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_near_copies_among_many_texts_with_much_in_common(spark):
    # Made-up texts: each holds 58 % of the same 160 words, so any two of them are similar at about 0.4.
    pick = random.Random(4)
    sets = [{w for w in range(160) if pick.random() < 0.58} for _ in range(4000)]
    for i in range(60):
        own = sorted(sets[i])
        new = len(own) // 12
        sets[-1 - i] = set(own[new:]) | {1000 * (i + 1) + j for j in range(new)}
    rows = [(i, " ".join(f"w{w}" for w in sorted(words))) for i, words in enumerate(sets)]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words_each=1)
    groups = {r.doc_id: r.component_id for r in found.collect()}
    assert [i for i in range(60) if groups[i] != groups[3999 - i]] == []


def test_estimate_follows_similarity():
    draw = np.random.default_rng(1)
    for common in (100, 700, 950):
        a, b = (draw.integers(0, 1 << 63, 1000, dtype=np.uint64) for _ in range(2))
        b[:common] = a[:common]
        one, other = (near_dedup.registers(np.unique(x))[None] for x in (a, b))
        n = np.array([1000])
        assert abs(near_dedup.estimated_similarity(one, other, n, n)[0] - common / (2000 - common)) < 0.12


def test_last_bytes_that_agree_by_chance_do_not_count():
    draw = np.random.default_rng(2)
    one, other = (np.stack([near_dedup.registers(draw.integers(0, 1 << 63, 50, dtype=np.uint64)) for _ in range(400)]).astype(np.uint8) for _ in range(2))
    n = np.full(400, 50)
    assert abs(near_dedup.estimated_similarity(one, other, n, n).mean()) < 0.002


def test_shingle_sets_leave_in_small_batches():
    texts = [" ".join(f"{row}.{word}" for word in range(40_000)) for row in range(30)]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(30), "text": texts, "cluster": [1] * 30, "block": [0] * 30, "blocks": [1] * 30})
    sent = list(near_dedup._sets(1)(iter([batch])))
    assert max(b.nbytes for b in sent) < 5 << 20
    assert [i for b in sent for i in b["doc_id"].to_pylist()] == list(range(30))


def test_links_connect_blocks_exactly():
    draw = random.Random(2)
    base = np.arange(100, dtype=np.uint64)
    sets = [np.unique(np.r_[base[sorted(draw.sample(range(100), 100 - k))], np.arange(k, dtype=np.uint64) + 1000 * (k + 1)]) for k in range(30)]
    parent = list(range(30))

    def root(parent, i):
        return i if parent[i] == i else root(parent, parent[i])

    for i, j in near_dedup.links_among(sets, 80):
        parent[root(parent, j)] = root(parent, i)
    plainly = list(range(30))
    for i in range(30):
        for j in range(i):
            both = len(np.intersect1d(sets[i], sets[j]))
            if 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                plainly[root(plainly, j)] = root(plainly, i)
    assert [[root(parent, i) == root(parent, j) for i in range(30)] for j in range(30)] == [
        [root(plainly, i) == root(plainly, j) for i in range(30)] for j in range(30)]


def test_repeated_passages_go(documents, nothing):
    result = substring_dedup.remove_repeated_passages(documents, 13)
    assert result.columns == ["doc_id", "text", "lang", "n_lines", "spans", "n_words", "n_removed"]
    rows = result.collect()
    expected = plain.drop_repeats(TEXTS, 13)
    assert {r.doc_id: (r.n_words, r.n_removed, " ".join(plain.words(r.text))) for r in rows} == expected
    assert all(r.text == TEXTS[r.doc_id] for r in rows if not r.n_removed)
    assert sum(r.n_removed for r in rows) > 1000
    assert substring_dedup.remove_repeated_passages(nothing).count() == 0


def test_long_repeats(documents, nothing):
    rows = suffix_dedup.repeated_passages(documents, 50).collect()
    expected = plain.long_repeats(TEXTS, 50)
    assert sorted((r.doc_id, r.start, r.n_words) for r in rows) == expected
    for r in rows[:50]:
        one, other = plain.words(TEXTS[r.doc_id])[r.start:], plain.words(TEXTS[r.other_id])[r.other_start:]
        assert one[:50] == other[:50] and (r.doc_id, r.start) != (r.other_id, r.other_start)
    assert suffix_dedup.repeated_passages(nothing).count() == 0


@pytest.mark.parametrize("holders", [200, 6000])
def test_long_repeats_around_a_frequent_notice(spark, holders):
    # Invented words: a 45-word notice in all texts; pairs of them also share words before it, behind it or on both sides.
    pick = random.Random(4)

    def prose(n):
        return [f"w{pick.randrange(10 ** 6)}" for _ in range(n)]

    notice, texts = prose(45), {}
    for i in range(0, holders, 2):
        before, behind = ((10, 0), (0, 10), (4, 4), (0, 0))[i // 2 % 4]
        shared = prose(before) + notice + prose(behind)
        texts |= {k: " ".join(prose(30) + shared + prose(30)) for k in (i, i + 1)}
    rows = suffix_dedup.repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 50).collect()
    assert sorted((r.doc_id, r.start, r.n_words) for r in rows) == plain.long_repeats(texts, 50)
    assert len(rows) == holders * 3 // 4 and all(r.other_id == r.doc_id ^ 1 for r in rows)


def test_languages_on_held_out_texts(spark, nothing):
    # Invented languages: words over different letter sequences.
    pick = random.Random(4)
    letters = {"aa": "aeioukmnt", "bb": "aeiouszrt", "cc": "éèaulrstd"}
    rows = [(i, " ".join("".join(pick.choices(letters[x], k=5)) for _ in range(30)), x) for i, x in enumerate(list(letters) * 40)]
    table = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 #", "bb"), (902, "É", None)], "doc_id long, text string, lang string")
    hidden = language.held_out(F.col("doc_id"))
    prototypes = language.learn_prototypes(table.filter(~hidden))
    found = language.identify_languages(table.withColumn("score", F.lit("own")), prototypes).withColumn("hidden", hidden).collect()
    judged = [r for r in found if r.hidden and r.doc_id < 900]
    assert sum(r.lang == r.lang_pred for r in judged) >= 0.95 * len(judged) > 20
    odd = {r.doc_id: (r.lang_pred, r.score) for r in found if r.doc_id >= 900}
    assert odd[900] == odd[901] == ("und", 0.0) and odd[902][0] in letters
    assert all(0 <= r.score <= 1 for r in found)
    assert language.learn_prototypes(nothing) == {}
    assert {r.lang_pred for r in language.identify_languages(table, {}).collect()} == {"und"}


def test_languages_where_no_text_has_a_letter(spark):
    rows = spark.createDataFrame([(1, "12 34", "en"), (2, None, "en"), (3, "", "de")], "doc_id long, text string, lang string").coalesce(1)
    learned = {"en": np.ones(language.DIMENSIONS), "de": -np.ones(language.DIMENSIONS)}
    assert [(r.lang_pred, r.score) for r in language.identify_languages(rows, learned).collect()] == [(language.UNKNOWN, 0.0)] * 3
    assert language.learn_prototypes(rows) == {}


def test_packing_round_trip(documents, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, capacity = Tokenizer.from_file(path), 256
    rows = packing.pack_documents(documents, path, capacity).collect()
    pieces = {}
    for r in sorted(rows, key=lambda r: r.piece):
        pieces.setdefault(r.doc_id, []).append(r)
    for i, text in TEXTS.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = pieces[i]
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)]).tolist()[:-1]
        assert sum(r.length for r in own) == len(ids) and all(r.length == capacity for r in own[1:])
        assert [r.ids_crc32 for r in own] == [packing.zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in own]
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= capacity and len(filled) <= 1.05 * sum(filled.values()) / capacity + 1
    assert packing.pack_documents(nothing, path).count() == 0


def test_segmentations_are_distinct_repeatable_and_spell_the_text(documents, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    samples = piece_sampling.sample_segmentations(documents, path, 3)
    rows = piece_sampling.decode_pieces(samples, path).collect()
    assert all(r.text == (TEXTS[r.doc_id] or "") for r in rows)
    assert len({(r.doc_id, tuple(r.ids)) for r in rows}) == len(rows) > 2 * len(TEXTS)
    again = piece_sampling.sample_segmentations(documents.repartition(2), path, 3).collect()
    assert {(r.doc_id, r.sample, tuple(r.ids)) for r in again} == {(r.doc_id, r.sample, tuple(r.ids)) for r in rows}
    assert piece_sampling.sample_segmentations(nothing, path).count() == 0


def test_segmentation_query_decodes_its_samples(documents, tmp_path):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.sampled_segmentations(documents.sparkSession, str(tmp_path)).collect()
    assert {r.doc_id for r in rows} == set(TEXTS)
    assert all(r.text_sha256 == hashlib.sha256((TEXTS[r.doc_id] or "").encode()).hexdigest() for r in rows)


def test_segmentations_follow_their_probabilities(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = piece_sampling.sample_segmentations(spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("inin").alias("text")), path, 2).collect()
    first = {}
    for r in rows:
        if r.sample == 0:
            first.setdefault(tuple(r.ids), [0, r.log_prob])[0] += 1
    for count, log_prob in first.values():
        p = np.exp(log_prob)
        assert abs(count / 4000 - p) < 5 * np.sqrt(p * (1 - p) / 4000) + 1e-3
    # Weighted by the inclusion score, the samples' probabilities add up to 1 on average.
    assert abs(sum(np.exp(r.log_prob - r.log_inclusion) for r in rows) / 4000 - 1) < 0.05


def test_paths_of_different_texts_are_walked_together():
    class Walks:
        calls = 0

        def walk(self, states, keys):
            self.calls += 1
            return states * 2, keys, np.arange(len(states) + 1)

    def sampler(*states):
        edges, keys, first = yield np.array(states), np.array(states)
        return [edges.tolist(), keys.tolist(), first.tolist()]

    walks = Walks()
    assert piece_sampling._side_by_side(walks, [sampler(1, 2), sampler(3)]) == [[[2, 4], [1, 2], [0, 1, 2]], [[6], [3], [0, 1]]]
    assert walks.calls == 1
