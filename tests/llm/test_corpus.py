"""The corpus operators on small made-up rows, odd ones included, against plain restatements."""

from __future__ import annotations

import hashlib
import os
import random
import re
import sys
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketlens.llm.common import landed
from marketlens.llm import chat, components, graph_index, lexicon, mixing, near_duplicates, neighbours, packing, passages, quality, reshard, tokens, toxicity, url_filter

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, size string"


def words(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, blank, short, long, repeated and nearly equal texts; ``size`` clashes with an operator's column."""
    long = words(3000, 1)
    base = words(300, 2).split()
    near = " ".join(base[:150] + ["changed"] + base[151:])
    shared = words(60, 3)
    texts = [None, "", " \n\t", "one two", "one two", long, " ".join(base), near, near, words(80, 4) + " " + shared, words(90, 5) + "\n" + shared + " " + words(20, 6), "a b c\na b c\na b c d"]
    rows = [(i, t, None if i == 3 else "en", None if i % 4 == 0 else f"s{i % 4}", len(t or ""), "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shared_passage_is_found_and_cut_once(docs, none):
    found = {(r.doc_id, r.removed) for r in passages.shared_passages(docs).collect()}
    assert {(9, False), (10, True)} <= found
    assert {i for i, _ in found} <= {6, 7, 8, 9, 10}
    cut = {r.doc_id: r.text for r in passages.without_shared_passages(docs).collect()}
    before = {r.doc_id: r.text for r in docs.collect()}
    assert len(cut) == len(before) and cut[9] == before[9] and cut[5] == before[5] and cut[0] is None
    assert words(90, 5)[:400] in cut[10] and words(60, 3) not in cut[10]
    assert passages.shared_passages(none).count() == 0 and passages.without_shared_passages(none).count() == 0


def test_repeated_rows_are_cut_like_single_ones(docs):
    other = words(30, 8) + " " + words(60, 3) + " " + words(40, 9)
    again = docs.where("doc_id = 10")
    rows = docs.unionByName(again).unionByName(again.withColumn("text", F.lit(other)))
    single = {r.text for r in passages.without_shared_passages(docs).where("doc_id = 10").collect()}
    cut = Counter(r.text for r in passages.without_shared_passages(rows).where("doc_id = 10").collect())
    assert len(cut) == 2 and {t for t, n in cut.items() if n == 2} == single
    rest = next(t for t, n in cut.items() if n == 1)
    assert other.startswith(rest[:170]) and rest.endswith(words(40, 9)[-200:]) and words(60, 3)[60:300] not in rest
    assert passages.shared_passages(rows).where("doc_id = 10").count() == 2


def test_packed_pieces_hold_each_id_once(docs, none):
    text = packing.tokenizer_text(packing.default_tokenizer())
    rows = packing.packed_documents(docs, text, 256).collect()
    encode = tokens.WordEncoder(text)
    for doc in docs.collect():
        ids = b"".join(bytes(r.ids) for r in sorted((r for r in rows if r.doc_id == doc.doc_id), key=lambda r: r.start))
        assert ids == encode(doc.text or "") + (1).to_bytes(4, "little")
        pieces = sorted(r.start for r in rows if r.doc_id == doc.doc_id)
        length = {r.start: r.length for r in rows if r.doc_id == doc.doc_id}
        assert pieces[0] == 0 and all(a + length[a] == b for a, b in zip(pieces, pieces[1:]))
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 256
    assert packing.packed_documents(none, text).count() == 0


def test_word_encoder_equals_the_tokenizer():
    encode = tokens.WordEncoder(packing.tokenizer_text(packing.default_tokenizer()))
    rng = random.Random(1)
    odd = ["".join(rng.choice("aBcé'.,! \n\t1²Σςİßﬁ中😀<|>_-") for _ in range(25)) for _ in range(500)]
    for text in ["", "don't 'S", "x<|endoftext|>y.", "İ ΑΣ, Å", *odd]:
        assert np.frombuffer(encode(text), "<u4").tolist() == encode.full.encode(text, add_special_tokens=False).ids


def test_words_of_many_texts_are_looked_up_together(monkeypatch):
    content = packing.tokenizer_text(packing.default_tokenizer())
    encoder = tokens.word_encoder(content)
    assert tokens.word_encoder(content) is encoder  # a worker's next task finds the words of the last one
    monkeypatch.setattr(tokens, "KNOWN_WORDS", 40)
    monkeypatch.setattr(tokens, "BYTES_AT_ONCE", 300)
    texts = [None, "", *(f"{words(20, n % 7)} Größe*** (é), it's\n_{n}_ word{'#' * (n % 5)}'" for n in range(60)), " "]
    ids = [np.frombuffer(i, "<u4").tolist() for i in encoder.encode(pa.array(texts))]
    assert ids == [encoder.full.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert list(encoder.encode(pa.array([], pa.string()))) == []


def test_new_words_take_no_python_call_each():
    encoder = tokens.WordEncoder(packing.tokenizer_text(packing.default_tokenizer()))
    letters = "abcdefghijklmnopqrstuvwxyz"
    texts = pa.array([" ".join(f"{a}{b}{c}o, {a}{b}{c}o" for b in letters for c in letters) for a in letters[:10]])
    calls = Counter()
    sys.setprofile(lambda frame, event, arg: calls.update([event]))
    try:
        ids = list(encoder.encode(texts))
    finally:
        sys.setprofile(None)
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [encoder.full.encode(t, add_special_tokens=False).ids for t in texts.to_pylist()]
    assert calls["c_call"] < 6760  # the number of different words


def test_long_strings_do_not_fill_the_memory(monkeypatch):
    monkeypatch.setattr(tokens, "KNOWN_WORDS", 1000)
    encoder = tokens.WordEncoder(packing.tokenizer_text(packing.default_tokenizer()))
    texts = pa.array([f"{n}-" * 1000 for n in range(50)] + ["中文" * 500 + chr(0x4E00 + n) for n in range(50)])
    ids = list(encoder.encode(texts))
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [encoder.full.encode(t, add_special_tokens=False).ids for t in texts.to_pylist()]
    assert all(0 < known.ids.nbytes < 50_000 for known in (encoder.words, encoder.others)) and sum(map(len, ids)) > 500_000


def test_nearest_vectors(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(600, 8)).astype(np.float32)
    points[100:140] = points[0]  # more copies than the nearest ten can hold
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(1000, None), (1001, [0.0] * 8), (1002, [None] * 8), (1003, [float("nan")] * 8), (1004, [1.0, 2.0]), (5, points[5].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, table.where("vec_id % 100 = 0 or vec_id > 999"), shard_rows=250).collect()
    hits = 0
    for q in range(0, 600, 100):
        gap = np.sqrt(((points.astype(float) - points[q]) ** 2).sum(1))
        gap[q] = np.inf
        got = [r.vec_id for r in sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)]
        hits += len(set(got) & set(np.lexsort((np.arange(600), gap))[:10].tolist()))
    assert hits >= 54 and {r.query_id for r in found} == set(range(0, 600, 100))
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


def test_graph_reaches_every_point():
    points = np.random.default_rng(1).normal(size=(400, 6)).astype(np.float32)
    near, gap = graph_index.GraphIndex(points, degree=12, beam=32).search(points, 32)
    assert (near[:, 0] == np.arange(400)).mean() > 0.98


def test_toxicity_lexicon_and_scores(spark, none):
    terms = lexicon.Lexicon(["idiot", "moron", "lowe*"])
    assert [terms[w] and terms[w][0] for w in ("Idiot,", "idi0t", "idot", "lowein", "mo", "window")] == [1, 2, 2, 1, None, None]
    # Made-up insults, for the test only.
    texts = ["you idiot and moron"] * 20 + ["a fine day"] * 40 + [None, ""]
    table = spark.createDataFrame([(i, t and f"{t} {words(5, i)}") for i, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 20)) for i in range(0, 60, 2)] + [(1, None)], "doc_id long, toxic int")
    score = {r.doc_id: r.score for r in toxicity.toxicity_scores(table, labels).collect()}
    assert len(score) == 62 and min(score[i] for i in range(20)) > 0.7 > 0.3 > max(score[i] for i in range(20, 62))
    assert toxicity.toxicity_scores(none, labels).count() == 0


def test_chat_layouts_give_the_same_turns(spark):
    said = [("user", "hi </s> <\\|end|> <|end|>"), ("assistant", "yes [INST]")]
    import json

    records = [
        json.dumps({"messages": [{"role": r, "content": t} for r, t in said]}),
        json.dumps({"conversations": [{"from": {"user": "human", "assistant": "gpt"}[r], "value": t} for r, t in said]}),
        json.dumps({"prompt": said[0][1], "completion": said[1][1]}),
        json.dumps({"instruction": said[0][1], "output": said[1][1]}),
    ]
    table = spark.createDataFrame([(i, 0, r) for i, r in enumerate(records)] + [(8, 0, "{"), (9, 0, None), (10, 0, '{"a": 1}')], "conv_id long, position int, record string")
    rows = {r.conv_id: r for r in chat.format_chat_records(table).collect()}
    lines = "".join(f"{r}\n{t}\n" for r, t in said)
    for i in range(4):
        assert rows[i].turns_sha256 == hashlib.sha256(lines.encode()).hexdigest() and rows[i].loss_chars == len(said[1][1])
    assert [rows[i].n_turns for i in (8, 9, 10)] == [0, 0, 0]
    formatted = "".join(s.text for s in chat.format_conversations(chat.canonical_turns(table)).where("conv_id = 0").first().segments)
    assert formatted.count("</s>") == 0 and formatted.count("<|end|>") == 2


def test_near_duplicates_equal_brute_force(docs, none):
    found = {r.doc_id: (r.class_id, r.links) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {i: (i, 0) for i in (0, 1, 2, 5, 9, 10, 11)} | {3: (3, 1), 4: (3, 1), 6: (6, 2), 7: (6, 2), 8: (6, 2)}
    assert near_duplicates.near_duplicates(none).count() == 0


def test_tiles_count_every_link_once(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates.tiles, "__defaults__", (4,))
    base = words(400, 7).split()
    rows = [(i, " ".join(base[:i] + [f"new{i}"] + base[i + 1 :])) for i in range(0, 390, 20)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.class_id, r.links) for r in found} == {(0, len(rows) - 1)}


def test_components(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(30)] + [(50, 40), (51, 50)], "a long, b long")
    roots = {r.a: r.root for r in components.connected_components(edges).collect()}
    assert roots == {i: 0 for i in range(1, 31)} | {50: 40, 51: 40}


def test_resharding_moves_little_and_balances(spark):
    rng = random.Random(3)
    rows = spark.createDataFrame([(i, rng.randint(10, 500), i % 3 if i % 7 else 0) for i in range(2000)], "doc_id long, size long, old_shard int")
    placed = reshard.reshard(rows, 3, [1.0] * 4).collect()
    load, slots, moved = Counter(), Counter(), 0
    for r in placed:
        load[r.shard] += r.size
        slots[r.shard, r.slot] += 1
        moved += r.size * (r.shard != r.old_shard)
    total, old = sum(load.values()), Counter()
    for r in placed:
        old[r.old_shard] += r.size
    assert max(load.values()) - min(load.values()) < 0.01 * total
    assert moved < 1.05 * sum(max(0, n - total / 4) for n in old.values())
    assert all(slots[s, k] == 1 for s in load for k in range(sum(r.shard == s for r in placed)))
    assert reshard.reshard(rows.limit(0), 3, [1.0] * 4).count() == 0


def test_no_task_gets_more_of_a_shard_than_a_part(spark):
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit(100).cast("long").alias("size"), F.lit(0).alias("old_shard"))
    placed = reshard.reshard(rows, 1, [1.0, 1.0], blocks_per_shard=8, part_bytes=20_000).withColumn("task", F.spark_partition_id())
    tasks = placed.groupBy("task").agg(F.sum("size").alias("size"), F.count_distinct("shard").alias("shards")).collect()
    assert max(r.size for r in tasks) < 1.5 * 20_000 and {r.shards for r in tasks} == {1}
    slots = placed.groupBy("shard").agg(F.count("*").alias("n"), F.count_distinct("slot").alias("slots"), F.max("slot").alias("last"))
    assert all(r.n == r.slots == r.last + 1 for r in slots.collect())


def test_parts_take_small_blocks_together_and_cut_large_ones():
    first, cuts, parts = reshard.deal_parts(np.array([0, 1, 0, 0, 1]), np.array([40, 250, 50, 30, 10]), 100)
    assert (first.tolist(), cuts.tolist(), parts) == ([0, 2, 0, 1, 5], [1, 3, 1, 1, 1], 6)


def test_new_shards_hold_every_text(spark, docs, none, scratch):
    old = docs.withColumn("old_shard", F.when(F.col("doc_id") < 9, 0).otherwise(1))
    rows = reshard.reshard_documents(old, 2, 3).collect()
    text = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len(t) + 16, zlib.crc32(t)) for i, t in text.items()}
    assert len(rows) == len(text) and reshard.reshard_documents(none.withColumn("old_shard", F.lit(0)), 2, 3).count() == 0
    placed = old.withColumn("shard", F.when(F.col("doc_id") == 3, 2).otherwise(F.col("old_shard")))
    assert reshard.rewrite_shards(placed, 2, f"{scratch}/shards") == [1]
    written = spark.read.parquet(f"{scratch}/shards").collect()
    assert {r.doc_id: (r.shard, r.text) for r in written} == {r.doc_id: (r.shard, r.text) for r in placed.where("shard != 1").collect()}


def test_flow_prefers_cheap_moves():
    flow = reshard.cheapest_flow(np.array([6.0, 2.0]), np.array([3.0, 5.0]), np.array([[0.0, 5.0], [1.0, 0.0]]))
    assert flow.tolist() == [[3.0, 3.0], [0.0, 2.0]]


def test_url_verdicts(spark):
    urls = [None, "no scheme", "https://A.Example.ORG/es/1?x", "http://example.org/en/12", "http://x.com/de/", "http://xcom/de/", "http://sussex-beds.net/", "http://casino.net#a", "http://cheap-pills.net/free", "http://a.net/free"]
    rows = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    assert [(r.rule, r.verdict) for r in sorted(rows)] == [
        (None, "allow"), (None, "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/de/", "block"),
        (None, "allow"), (None, "allow"), (None, "block"), (None, "block"), (None, "allow"),
    ]
    assert (rows[2].host, rows[2].path) == ("a.example.org", "/es/1")


def test_mix_meets_its_targets(docs, none):
    sized = docs.withColumn("size", mixing.word_count(F.col("text")))
    rows = mixing.mix_sources(sized, block_words=10).collect()
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 2 * r.size
    assert all(abs(taken[s] - target[s]) <= 15 for s in target)
    assert abs(sum(target.values()) - 1.5 * sum(r.size for r in rows)) < 1e-6
    text = {r.doc_id: [] for r in rows}
    for r in mixing.mixed_documents(mixing.mix_sources(sized, block_words=10)).collect():
        text[r.doc_id].append(r.text)
    assert all(sum(len(t.split()) for t in text[r.doc_id]) == r.taken for r in rows)
    assert mixing.mix_sources(none.withColumn("size", F.lit(0).cast("long"))).count() == 0


def test_quality_counts_equal_plain_python(docs, none):
    marked = docs.withColumn("text", F.when(F.col("doc_id") == 9, F.concat(F.lit("# a|b <c>\n\n# a|b <c>\n \n"), "text")).otherwise(F.col("text")))
    rows = quality.text_statistics(marked).collect()
    for r in rows:
        text = r.text or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        again = Counter(zip(found, found[1:], found[2:]))
        covered = {k for i in range(len(found) - 2) if again[tuple(found[i : i + 3])] > 1 for k in (i, i + 1, i + 2)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(found), sum(map(len, found)), len(covered))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
    failed = {r.doc_id: r.n_words < 50 or 2 * r.n_repeat_words > r.n_words for r in rows}
    judged = quality.judge_documents(landed(quality.text_statistics(marked).drop("text"), "counts")).collect()
    assert {r.doc_id: r.base_failed for r in judged} == failed and not any(r.kept and r.base_failed for r in judged)
    assert quality.good_documents(docs).count() > 0 and quality.good_documents(none).count() == 0


def test_no_repeats_in_a_very_long_text_of_different_words(spark):
    text = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3_999_999)), lambda i: F.hex(i)), " ")
    row = quality.text_statistics(spark.range(1).select(text.alias("text"))).select("n_words", "n_repeat_words").first()
    assert tuple(row) == (4_000_000, 0)


def test_documents_without_an_id_are_judged_too(spark):
    rows = [(i or None, words(120, i), "en", "s") for i in range(30)]
    kept = quality.good_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert kept.where("doc_id is null").count() == 1


def test_outliers_equal_a_plain_estimate(spark):
    rng = np.random.default_rng(5)
    rows = [(i, int(n), int(n * rng.uniform(4, 6)), int(rng.integers(0, 9)), 20, int(rng.integers(0, 4)), int(rng.integers(0, 30)), "en", None) for i, n in enumerate(rng.integers(60, 900, 80))]
    names = "doc_id long, n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long, lang string, source string"
    found = {r.doc_id: r.distance for r in quality.outlier_distances(spark.createDataFrame(rows, names)).collect()}
    n, chars, symbols, lines, dup, repeats = np.array([r[1:7] for r in rows], float).T
    points = np.stack([np.log((chars + 60) / (n + 10)), np.log1p(100 * symbols / (n + 50)), np.sqrt(dup / (lines + 10)), np.sqrt(repeats / (n + 50))], 1)

    def lowest(values: np.ndarray, part: float) -> np.ndarray:
        return np.sort(values, axis=0)[int(np.ceil(part * len(values))) - 1]

    prior = np.diag([s**2 for s in quality.SPREAD.values()])
    mean, cov = lowest(points, 0.5), prior
    for _ in range(3):
        gap = np.einsum("ij,jk,ik->i", points - mean, np.linalg.inv(cov), points - mean)
        near = points[gap <= lowest(gap, 0.75)]
        mean, cov = near.mean(0), (np.cov(near.T, bias=True) * len(near) + 20 * prior) / (len(near) + 20) + prior / 4
    want = np.sqrt(np.einsum("ij,jk,ik->i", points - mean, np.linalg.inv(cov), points - mean))
    assert np.allclose([found[i] for i in range(len(rows))], want, rtol=1e-6)


def test_junk_cannot_hide_in_its_group(spark):
    # Made-up junk: a fifth of the texts are words with symbols.
    rows = [(i, words(120, i) if i % 5 else words(120, i).replace(" ", "### "), "en", "s") for i in range(200)]
    kept = {r.doc_id for r in quality.good_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert kept == {i for i in range(200) if i % 5}


def test_queries_run_over_the_odd_table(spark, data_root):
    tables = os.path.join(data_root, "odd")
    if os.path.isdir(tables):
        assert quality.quality_rules_job(spark, tables).count() == spark.read.parquet(f"{tables}/documents.parquet").count()
