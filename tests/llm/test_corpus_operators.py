"""Text-corpus operators on small rows: brute force, round trips and odd values.

All texts, addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from tickweave.llm import (archives, binary_search, bpe, components, fingerprints, jaccard_join, jobs, packing,
                           personal_data, quality, shards, toxicity)
from tickweave.llm.labelled import fitted, keep_by_score, labelled_sample

WORDS = "the quick brown fox jumps over a lazy dog while seven wizards pack my box with jugs".split()
ODD = [None, "", " ", "\n\t ", "a", "A b", "é😀 don't 'll", "x" * 5000, "one two three " * 3000]
SCHEMA = "doc_id long, text string, id string, score string, n int"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    rows = list(ODD)
    for group in range(12):
        base = prose(group, 90).split()
        for copy in range(6):               # near copies with a few other words, and exact ones
            own = list(base)
            for i in range(copy // 2):
                own[(17 * i + 31 * copy) % len(own)] = f"edit{copy}"
            rows.append(" ".join(own))
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Columns beside id and text have names that operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "y", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("t", pat_str=bpe.SPLIT, mergeable_ranks=bpe.parse_ranks(ranks), special_tokens={})


def test_tokens_equal_the_library_and_decode(docs, texts, ranks, library):
    for row in bpe.encode_texts(docs, ranks).collect():
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_tokens_of_random_strings(ranks, library):
    rng = random.Random(1)
    strings = ["".join(rng.choice("ab's trlvemd'  \n\t1é😀.!") for _ in range(rng.randrange(25))) for _ in range(3000)]
    ids, offsets = bpe.Encoder.of(ranks).encode(pa.array(strings))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [library.encode_ordinary(s) for s in strings]


def test_packing_places_every_token_once(docs, texts, ranks, library):
    rows = packing.pack(packing.token_pieces(docs, ranks, 64), 64).toPandas()
    for doc, own in rows.sort_values("start").groupby("doc_id"):
        assert [i for x in own.ids for i in x] == library.encode_ordinary(texts[doc] or "") + [0]
        assert own.ids_crc32.tolist() == [zlib.crc32(np.array(x, "<u4").tobytes()) for x in own.ids]
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 64
    assert set(rows.doc_id) == set(range(len(texts)))


def test_packed_documents_place_their_ids(spark, sf001, monkeypatch):
    seen, pack = [], packing.pack
    monkeypatch.setattr(packing, "pack", lambda pieces, capacity: seen.append(pieces) or pack(pieces, capacity))
    columns = ["doc_id", "start", "length", "ids_crc32"]
    rows = jobs.packed_documents(spark, sf001, os.environ["TOKENIZER_DIR"]).select(columns).collect()
    assert "ids" in seen[0].columns and sorted(rows) == sorted(seen[0].select(columns).collect())


def test_pipeline_packs_token_ids(spark, docs, texts, library):
    rows = corpus_pipeline.pack_tokens(spark, docs, "").orderBy("start").collect()
    for i, text in enumerate(texts):
        assert [x for r in rows if r["doc_id"] == i for x in r["ids"]] == library.encode_ordinary(text or "") + [0]


def test_patterns_use_up_the_histogram():
    histogram = {1: 50, 7: 13, 30: 9, 33: 4, 64: 3}
    used = Counter()
    for pattern, count in packing.packing_patterns(histogram, 64).items():
        assert sum(length * times for length, times in pattern) <= 64
        for length, times in pattern:
            used[length] += times * count
    assert used == histogram


def test_shards_are_even_contiguous_and_complete(docs, texts):
    rows = shards.byte_shards(docs, 7).toPandas().sort_values("doc_id")
    sizes = [len((t or "").encode()) + 16 for t in texts]
    assert rows["size"].tolist() == sizes and rows.shard.is_monotonic_increasing
    assert rows.text_crc32.tolist() == [zlib.crc32((t or "").encode()) for t in texts]
    assert all(own.slot.tolist() == list(range(len(own))) for _, own in rows.groupby("shard"))
    per = rows.groupby("shard")["size"].sum()
    assert (abs(per - sum(sizes) / 7) <= max(sizes)).all()


def test_fingerprints_keep_rightmost_minima_and_lowest_hashes(docs):
    rows = docs.select("text", fingerprints.winnow(F.col("text")).alias("kept"),
                       fingerprints.winnow(F.col("text"), dense=10 ** 6).alias("every")).collect()
    window, dense = fingerprints.WINDOW, fingerprints.DENSE
    for row in rows:
        length, every = len(re.sub(r"\s+", " ", row["text"] or "").strip()), row["every"]
        assert [(fingerprints.LAST - (k & fingerprints.LAST)) // 4 for k in every] == list(range(length))
        minima = {min(every[i:i + window]) for i in range(length - window + 1)}
        lowest = {k for k in every if length <= dense or k >> 32 < int(dense * 2 ** 31 / length)}
        assert row["kept"] == sorted(minima | lowest, key=lambda k: -(k & fingerprints.LAST))
        assert length < 2000 or len(row["kept"]) < 0.2 * length or len(set(row["text"].split())) < 4


def test_window_minima_of_repetitive_texts(spark):
    """Texts with many equal grams, around the ends of windows; hashes are compared without a set of them all."""
    made = ["a" * 500, "ab" * 300, "=" * 140 + prose(4, 60) + "=" * 140, prose(5, 40) * 6, "x" * 128, "x" * 129, None, " "]
    made += [(prose(6, 80) + "-" * 20)[-n:] for n in range(129, 146)]
    texts = spark.createDataFrame([(t,) for t in made], "text string")
    found = texts.select(fingerprints.winnow(F.col("text")).alias("kept"))
    every = texts.select(fingerprints.winnow(F.col("text"), dense=10 ** 6)).collect()
    for (kept,), (all_of,) in zip(found.collect(), every, strict=True):
        n, window = len(all_of), fingerprints.WINDOW
        minima = {min(all_of[i:i + window]) for i in range(n - window + 1)}
        assert kept == [k for k in all_of if n <= fingerprints.DENSE or k in minima
                        or k >> 32 < int(fingerprints.DENSE * 2 ** 31 / n)]
    assert "array_distinct" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_one_more_letter_changes_fingerprints_little_at_any_length(spark):
    text = prose(3, 80).replace(" ", "-")
    rows = spark.createDataFrame([(n, text[:n], text[:n + 1]) for n in range(1, 401)], "n int, a string, b string")
    alike = rows.select("n", fingerprints.likeness(fingerprints.winnow(F.col("a")), fingerprints.winnow(F.col("b"))))
    assert all(like >= min(0.94, n / (n + 1)) - 1e-9 for n, like in alike.collect())


def test_half_edited_short_and_unspaced_texts_are_alike(spark):
    chinese = "".join(chr(0x4E00 + random.Random(5).randrange(1, 9) * i) for i in range(300))
    pairs = [("seven wizards pack my box with jugs", "seven wizards pack over a lazy dog"),
             (chinese, chinese[:150] + chinese[:149:-1])]
    rows = spark.createDataFrame(pairs, "a string, b string")
    alike = rows.select(fingerprints.likeness(fingerprints.winnow(F.col("a")), fingerprints.winnow(F.col("b"))))
    assert all(0.1 < r[0] < 0.6 for r in alike.collect())


def test_fingerprint_likeness(spark):
    rows = spark.createDataFrame([(prose(1, 80), prose(1, 80)), (prose(1, 80), prose(2, 80)), ("", ""), ("", "a")],
                                 "a string, b string")
    alike = rows.select(fingerprints.likeness(fingerprints.winnow(F.col("a")), fingerprints.winnow(F.col("b"))))
    assert [r[0] for r in alike.collect()] == [1.0, 0.0, 1.0, 0.0]


def expected_components(texts, words, percent):
    def cut(text):
        own = [w for w in re.split("[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        return {tuple(own[i:i + words]) for i in range(max(1, len(own) - words + 1))} if own else set()

    sets, root = [cut(t) for t in texts], list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i in range(len(texts)):
            for j in range(i):
                both = len(sets[i] & sets[j])
                if sets[i] and 100 * both >= percent * len(sets[i] | sets[j]) and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return {i: (len(sets[i]), r) for i, r in enumerate(root)}


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_equal_all_pairs(docs, texts, words, percent):
    rows = jaccard_join.near_duplicates(docs, words, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == expected_components(texts, words, percent)


def test_components_follow_long_chains(spark):
    jaccard_join.work_root(spark)
    chain = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in components.components(chain).collect()} == {(i, 0) for i in range(41)}


def test_archives_read_back(spark, tmp_path):
    html = ["<p>one</p>", None, "", "<p>one</p>", "é" * 3000, "<p>one</p>", "\r\n\r\nWARC/1.1\r\n"]
    urls = ["http://a.example.com/x", None, "https://b.example.org:8080/q?z=1", "http://a.example.com/x", "no url", "", "a\tb"]
    pages = spark.createDataFrame(list(zip(range(7), urls, html)), "page_id long, url string, html string")
    captures = archives.write_archives(pages, str(tmp_path)).persist()
    index = archives.write_index(captures, str(tmp_path))
    rows = {int(r["id"]): r for r in archives.read_captures(pages, str(tmp_path), index).collect()}
    for i, text in enumerate(html):
        payload, first = (text or "").encode(), [h or "" for h in html].index(text or "")
        row = rows[i]
        assert row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row["record_type"], row["refers_to"]) == (("response", None) if first == i else ("revisit", str(first)))
        assert row["payload"] == (payload if first == i else None)


def test_nearest_codes_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    codes = rng.integers(-2 ** 63, 2 ** 63, 1500)
    codes[200:900] = codes[7]               # one very common code
    rows = spark.createDataFrame([(i, int(c)) for i, c in enumerate(codes)], "id long, code long")
    jaccard_join.work_root(spark)
    found = binary_search.nearest(rows, rows.where("id % 100 = 0"), 5).toPandas()
    for query in range(0, 1500, 100):
        distance = np.bitwise_count(codes.view(np.uint64) ^ codes.view(np.uint64)[query]).astype(int)
        expected = sorted((d, i) for i, d in enumerate(distance.tolist()) if i != query)[:5]
        own = found[found.query_id == query].sort_values("rank")
        assert list(zip(own.distance, own.id)) == expected


def test_personal_data_rules():
    text = "a.b@c-d.org, @x y@z 1.2.3.4, 300.1.1.1, 4111 1111 1111 1111, 4111111111111112, +49 (0)30 123456, +1 2"
    found = [(personal_data.KINDS[k], text[a:b]) for k, a, b in personal_data.strict_spans(text)]
    assert found == [("email", "a.b@c-d.org"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"),
                     ("phone", "+49 (0)30 123456")]


@pytest.mark.parametrize("address", ["jo [at] example.com", "jo(at)example(dot)com", "jo at example dot com"])
def test_spelled_out_addresses_are_candidates_in_any_text(address):
    found = personal_data.loose_spans(f"write to {address}, please", [])
    assert found == [(0, 9, 9 + len(address))]


def test_classifier_accepts_some_candidates_and_rejects_others(spark):
    # Invented numbers and addresses.
    true = ["call me: 555-010-{0}", "my mobile (555) 010-{0}", "write to jo{0} [at] example [dot] com",
            "contact jo{0} at example dot org"]
    false = ["credit 4111 1111 1111 1112, item {0}", "number 4111111111111112 of {0}", "order 555-010-{0}",
             "invoice 555 010 {0}", "look at example{0}.com"]
    sure = ["mail jo{0}@example.com", "phone +1 555 010 {0}", "card 4111 1111 1111 1111, {0}", "host 10.0.0.1 {0}"]
    texts = [(form, form.format(1000 + i)) for form in true + false + sure for i in range(20)]
    found = personal_data.find_personal_data(spark.createDataFrame(texts, "doc_id string, text string")).collect()
    assert len(found) == len(texts)
    assert {r["doc_id"] for r in found if r["added"]} == set(true)
    assert {r["doc_id"] for r in found if r["strict"]} == set(sure)
    assert {len(r["added"]) for r in found if r["doc_id"] in true} == {1}


def test_personal_data_is_masked_and_odd_rows_stay(docs, spark, texts):
    rows = {r["doc_id"]: r["text"] for r in personal_data.mask_personal_data(docs).collect()}
    assert rows == dict(enumerate(texts))
    one = spark.createDataFrame([(1, "mail jo@example.com or +1 (555) 010-9999")], "doc_id long, text string")
    assert personal_data.mask_personal_data(one).first()["text"] == "mail [EMAIL] or [PHONE]"


@pytest.mark.parametrize(("module", "model"), [(toxicity, toxicity.ToxicityModel), (quality, quality.QualityModel)])
def test_classifiers_tell_held_out_texts_apart(spark, docs, module, model):
    bad = ["snark", "grump", "blorg"]       # invented insults
    rows = [(i, prose(i, 60) + (f" {bad[i % 3]}{i % 7} " * 6 if i % 2 else "")) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(None, 1), (5000, 0), (1, None)],
                                   "doc_id long, label int")
    fields = fitted(labelled_sample(table, labels, "label", 1000), module.train)
    scores = module.score_documents(table, model(**fields)).where("doc_id >= 300").toPandas().set_index("doc_id").score
    assert ((scores > 0.5) == (scores.index % 2 == 1)).mean() > 0.95
    assert module.score_documents(docs, model(**fields)).where("score between 0 and 1").count() == len(docs.collect())


def test_filter_keeps_all_columns(docs):
    kept = keep_by_score(docs, lambda texts: np.arange(len(texts)), lambda score: score >= 0)
    assert kept.columns == docs.columns and kept.count() == docs.count()


def test_messages_equal_a_plain_loop():
    steps = np.random.default_rng(0).uniform(0.1, 2, (333, 2, 2))
    state, expected = np.array([0.5, 0.5]), []
    for step in steps:
        state = state @ step
        state = state / state.sum()
        expected.append(state)
    assert np.allclose(toxicity.messages(steps), expected)


def test_empty_tables(spark, ranks):
    none = spark.createDataFrame([], "doc_id long, text string")
    jaccard_join.work_root(spark)
    assert bpe.encode_texts(none, ranks).count() == 0
    assert packing.pack(packing.token_pieces(none, ranks, 64), 64).count() == 0
    assert shards.byte_shards(none, 4).count() == 0
    assert jaccard_join.near_duplicates(none).count() == 0
    assert personal_data.find_personal_data(none).count() == 0
    assert fitted(none.select("text", F.lit(1).alias("label")), quality.train)["bias"] == 0.0
