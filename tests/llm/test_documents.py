"""Operators on documents against plain Python on small tables with odd rows.

All texts, labels and credentials below are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketry.llm import exact_dedup, fingerprints, language_id, mixing, near_dedup, packing, quality, secret_scan, sharding
from basketry.llm.words import shingle_set

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
random.seed(4)
WORDS = ["".join(random.choices("abcdefghij", k=5)) for _ in range(300)]


def prose(n: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def near_copy(text: str, edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), edits):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


def odd_texts() -> dict[int, str | None]:
    base, long = prose(120, 1), prose(30_000, 2)
    texts = [None, "", " \n\t", "One", "one", "Two words", "Été", "été", base, base.upper(), long, long + " end", "a b a b a b"]
    texts += [near_copy(base, k, 50 + k) for k in range(1, 12)] + [prose(80, 100 + k) for k in range(12)]
    return dict(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "xx", None, None) for i, t in odd_texts().items()], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_golomb_codes_round_trip():
    for n in (0, 1, 5, 1000):
        values = np.sort(np.random.default_rng(n).integers(0, 1 << 36, n))
        values[: n // 3] = values[0] if n else 0
        assert exact_dedup.golomb_decode(exact_dedup.golomb_encode(values, 1 << 36), n, 1 << 36).tolist() == values.tolist()


def test_copies_are_those_of_equal_bytes(docs, empty):
    def digest(text):
        return hashlib.sha256((text or "").encode().lower()).hexdigest()

    texts = odd_texts()
    found = {r["doc_id"]: r for r in exact_dedup.mark_copies(docs).collect()}
    assert found.keys() == texts.keys()
    for i, row in found.items():
        group = [k for k, t in texts.items() if digest(t) == digest(texts[i])]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (max(group), len(group), i == max(group))
        assert row["text_sha256"] == digest(texts[i])
    assert exact_dedup.mark_copies(empty).count() == 0


def test_one_row_of_repeated_rows_stays(docs):
    kept = exact_dedup.drop_copies(docs.union(docs))
    assert kept.columns == docs.columns
    assert kept.count() == exact_dedup.mark_copies(docs).where("kept").count()


def test_a_reused_id_keeps_its_other_text(spark):
    rows = [(1, "a"), (1, "b"), (2, "a"), (3, "c"), (None, "b"), (None, "d"), (None, "d")]
    kept = exact_dedup.drop_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, "b"), (2, "a"), (3, "c"), (None, "d")]


def brute_components(texts: dict[int, str | None], width: int) -> dict[int, int]:
    sets = {i: set(shingle_set((t or "").encode(), width).tolist()) for i, t in texts.items()}
    component = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = component[a], component[b]
                component = {i: min(x, y) if c in (x, y) else c for i, c in component.items()}
    return component


@pytest.mark.parametrize("run_shingles", [near_dedup.RUN_SHINGLES, 700])
def test_near_duplicates_equal_brute_force(docs, run_shingles):
    """The second limit makes the group of near copies too large for one piece."""
    found = near_dedup.near_duplicates(docs, width=2, run_shingles=run_shingles).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == brute_components(odd_texts(), 2)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_no_link_of_a_large_cluster_depends_on_its_runs(spark):
    """Many texts alike in 70 per cent, each with one near copy, in runs of two."""
    base = prose(150, 9)
    texts = {i: near_copy(base, 7, i) for i in range(250)}
    texts |= {1000 + i: near_copy(t, 6, 1000 + i) for i, t in texts.items()}
    found = near_dedup.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), width=2, run_shingles=1).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == brute_components(texts, 2)


@pytest.mark.parametrize(("bits", "most"), [(1 << 25, 110), (1 << 12, 400)])
def test_texts_of_clusters_are_picked_before_a_shuffle(spark, monkeypatch, bits, most):
    monkeypatch.setattr(near_dedup, "FILTER_BITS", bits)
    texts = spark.range(-500, 1500).selectExpr("id AS node", "CAST(id AS string) AS text")
    wanted = texts.where("node % 20 = 0").select("node")
    found = near_dedup._likely_among(texts, wanted)
    assert found.columns == texts.columns
    nodes = [r.node for r in found.collect()]
    assert {r.node for r in wanted.collect()} <= set(nodes) and len(nodes) == len(set(nodes)) <= most


def test_near_duplicates_of_nothing(empty):
    assert near_dedup.near_duplicates(empty).count() == 0


def test_packed_pieces_give_the_tokens_back(docs, empty):
    path = packing.word_vocabulary()
    tokenizer, pieces = Tokenizer.from_file(path), packing.pack_documents(docs, path, length=64).collect()
    for i, text in odd_texts().items():
        own = sorted((p["start"], bytes(p["token_bytes"])) for p in pieces if p["doc_id"] == i)
        ids = np.frombuffer(b"".join(b for _, b in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    sequences: dict[int, list] = {}
    for p in pieces:
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for parts in sequences.values():
        ends = [0, *(o + n for o, n in sorted(parts))]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64
    assert packing.pack_documents(empty, path).count() == 0


def test_first_fit_decreasing():
    sizes = [random.randint(1, 100) for _ in range(500)]
    room: list[int] = []
    expected = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        bin_ = next((b for b, free in enumerate(room) if free >= sizes[i]), len(room))
        room += [100] * (bin_ == len(room))
        room[bin_] -= sizes[i]
        expected[i] = bin_
    assert packing.first_fit_decreasing(sizes, 100) == expected


def test_one_more_shard_takes_records_only_into_itself(spark):
    keys = spark.range(3000).select("id", sharding.rendezvous_shard(F.col("id"), [1, 1, 2]).alias("a"),
                                    sharding.rendezvous_shard(F.col("id"), [1, 1, 2, 1]).alias("b")).collect()
    assert {r["b"] for r in keys if r["a"] != r["b"]} == {3}
    assert 1300 < sum(r["a"] == 2 for r in keys) < 1700


def test_slots_have_no_gaps(docs, empty):
    rows = sharding.assign_shards(docs.union(docs), "doc_id", [1.0] * 3).select("shard", "slot").collect()
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert sharding.assign_shards(empty, "doc_id", [1.0]).count() == 0


def test_secrets_and_the_ledger(spark, scratch):
    key, digits = "AKIA" + "Q7" * 8, "0a1b2c3d" * 4  # made up
    texts = [(1, f"é {key}! Password: 'abc' token=hunter22"), (2, f"secret=token: abcdefgh {digits}"), (3, None), (4, ""), (5, f"é {key}! Password: 'abc' token=hunter22")]
    versions, ledger = spark.createDataFrame(texts, "path long, text string"), os.path.join(scratch, "ledger-test")
    for _ in range(2):
        found = {r["path"]: [(f["kind"], f["start"], f["stop"]) for f in r["findings"]] for r in secret_scan.scan_versions(versions, ledger).collect()}
        one = texts[0][1]
        assert found[1] == found[5] == [("access", 2, 22), ("assign", one.index("token"), len(one))]
        assert found[2] == [("hex", 23, 55)] and found[3] == found[4] == []
        assert spark.read.parquet(ledger).count() == 3  # the second run finds every blob in the ledger


def test_fingerprints_tell_near_from_far(spark, docs, empty):
    base = prose(300, 7)
    texts = spark.createDataFrame([(1, base), (2, base), (3, near_copy(base, 30, 1)), (4, prose(300, 8)), (5, None), (6, "")], "doc_id long, text string")
    prints = {r["doc_id"]: r["fingerprint"] for r in fingerprints.simhash(texts, ["doc_id"]).collect()}

    def distance(a, b):
        return (int(prints[a], 16) ^ int(prints[b], 16)).bit_count()

    assert distance(1, 2) == distance(5, 6) == 0 and distance(1, 3) < 45 < distance(1, 4)
    assert fingerprints.simhash(empty, ["doc_id"]).count() == 0


def test_near_copies_lie_within_the_radius(spark):
    base = prose(300, 7)
    texts = [(0, base), *((k, near_copy(base, k, k)) for k in (1, 3, 10)), (20, prose(300, 8))]
    prints = fingerprints.simhash(spark.createDataFrame(texts, "doc_id long, text string"), ["doc_id"])
    found = fingerprints.within_radius(prints.where("doc_id = 0"), prints).join(prints, "fingerprint")
    assert {r["doc_id"] for r in found.collect()} == {0, 1, 3, 10}


def test_default_search_equals_brute_force(spark):
    rng = random.Random(5)
    values = [rng.getrandbits(128) for _ in range(20)]
    values += [v ^ sum(1 << b for b in rng.sample(range(128), k)) for v in values[:20] for k in (10, 22, 23, 24)]
    table = spark.createDataFrame([(f"{v:032x}",) for v in set(values)], "fingerprint string")
    found = [(r["query"], r["fingerprint"], r["distance"]) for r in fingerprints.within_radius(table, table).collect()]
    near = [(a, b, (a ^ b).bit_count()) for a in set(values) for b in set(values)]
    assert sorted(found) == sorted((f"{a:032x}", f"{b:032x}", d) for a, b, d in near if d <= fingerprints.RADIUS)


def test_larger_tables_have_wider_blocks():
    blocks = [fingerprints.blocks_for(10 ** n) for n in range(12)]
    assert blocks == sorted(blocks, reverse=True) and blocks[5] == 8 and blocks[-1] == 4


@pytest.mark.parametrize(("radius", "blocks"), [(3, 5), (9, 4), (13, 6)])
def test_radius_search_equals_brute_force(spark, radius, blocks):
    rng = random.Random(3)
    values = [rng.getrandbits(128) for _ in range(40)]
    values += [v ^ sum(1 << b for b in rng.sample(range(128), k)) for v in values[:20] for k in (1, radius, radius + 1)]
    table = spark.createDataFrame([(f"{v:032x}",) for v in set(values)], "fingerprint string")
    found = {(r["query"], r["fingerprint"]) for r in fingerprints.within_radius(table, table, radius, blocks).collect()}
    assert found == {(f"{a:032x}", f"{b:032x}") for a in set(values) for b in set(values) if (a ^ b).bit_count() <= radius}


@pytest.fixture(scope="module")
def labelled(spark):
    """Two invented languages, and sound and noisy texts, with labels."""
    rows = []
    for i in range(240):
        words = prose(30, i).split() if i % 2 else [w.translate(str.maketrans("abcdefghij", "klmnopqrst")) for w in prose(30, i).split()]
        rows.append((i, " ".join(w + "!!" * (i % 3 == 0) for w in words), "first" if i % 2 else "second", int(i % 3 > 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, label int").withColumn("n_chars", F.length("text").cast("long"))


def with_text(like, text: str):
    return like.limit(1).withColumn("text", F.lit(text))


def test_languages_on_held_out_rows(labelled, docs, empty):
    model = language_id.learn_languages(labelled.where("doc_id < 160"))
    found = language_id.identify(labelled.where("doc_id >= 160"), model).join(labelled.select("doc_id", "lang"), "doc_id")
    assert found.count() == 80 and found.where("lang_pred <> lang OR rejected").count() == 0
    odd = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(docs, model).collect()}
    assert odd[0] == odd[1] == odd[2] == "und" and odd[3] != "und"
    both = " ".join(r["text"] for r in labelled.where("doc_id IN (160, 161)").collect())
    mixed, model.bar = with_text(labelled, both), 0.97
    assert language_id.identify(mixed, model).where("rejected OR score >= 0.97").count() == 0
    assert language_id.identify(with_text(labelled, "uvwxyz zyxwvu"), model).where("NOT rejected").count() == 0
    assert language_id.learn_languages(empty) is None
    assert language_id.identify(empty, None).count() == 0
    assert language_id.identify(docs, None).where("lang_pred = 'und' AND score = 0 AND NOT rejected").count() == docs.count()


def test_languages_are_learnt_from_whole_texts(spark):
    """Texts that begin alike for 100 words and differ only after that."""
    same, words = prose(100, 5), {"first": "uvw vwu wuv", "second": "xyz yzx zxy"}
    rows = [(i, f"{same} " + f"{words[lang]} " * 60, lang) for i in range(60) for lang in words]
    model = language_id.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    for lang, end in words.items():
        assert model.languages[model.probabilities(end.encode()).argmax()] == lang


def test_quality_on_held_out_rows(labelled, docs, empty):
    machine = quality.learn_quality(labelled.where("doc_id < 160"))
    scored = quality.score_quality(labelled.where("doc_id >= 160"), machine)
    assert scored.where((F.col("score") >= 0.5).cast("int") != F.col("label")).count() == 0
    assert quality.score_quality(docs, machine).where("score IS NULL OR score < 0 OR score > 1").count() == 0
    assert quality.score_quality(empty, None).count() == 0


def test_rates_meet_the_targets(labelled, empty):
    domains = labelled.withColumn("domain", F.when(F.col("label") == 1, "sound").otherwise("poor"))
    mixed = mixing.mix(labelled, domains, {"sound": 0.9, "poor": 0.1})
    row = mixed.agg(*(F.sum(F.col("tokens") * F.col("rate") * F.col("posteriors")[i]) for i in (0, 1)), F.min("rate")).first()
    assert abs(row[0] / (row[0] + row[1]) - 0.9) < 0.01 and row[2] >= 0
    taken = mixing.take_mixed(labelled, domains, {"sound": 0.9, "poor": 0.1})
    assert taken.where("label = 1").count() >= labelled.where("label = 1").count()
    assert taken.where("label = 0").count() < labelled.where("label = 0").count() * 0.6
    assert mixing.mix(empty, empty.withColumn("domain", F.col("lang"))).count() == 0


@pytest.mark.parametrize("share", [0.58, 0.55, 0.42])
def test_targets_are_met_where_domains_overlap(spark, share):
    rows = [(i, 100 + i % 7, [0.6, 0.4] if i % 2 else [0.4, 0.6]) for i in range(400)]
    members = spark.createDataFrame(rows, "doc_id long, tokens long, posteriors array<double>")
    rated = members.withColumn("rate", mixing._rate(mixing.fit_rates(members, {"a": share, "b": 1 - share})))
    a, b = rated.agg(*(F.sum(F.col("tokens") * F.col("rate") * F.col("posteriors")[i]) for i in (0, 1))).first()
    assert abs(a / (a + b) - share) < 0.002


def test_targets_out_of_reach_are_named(spark):
    members = spark.createDataFrame([(1, 100, [0.6, 0.4]), (2, 100, [0.4, 0.6])], "doc_id long, tokens long, posteriors array<double>")
    with pytest.warns(UserWarning, match="cannot be reached: .*b"):
        mixing.fit_rates(members, {"a": 0.9, "b": 0.1})


def test_secret_job_scans_only_texts_that_its_ledger_lacks(spark, scratch):
    folder, ledger = os.path.join(scratch, "secret-documents"), os.path.join(scratch, "kept-ledger")
    texts = ["password = hunter2222", None, "nothing", "password = hunter2222"]
    for n, scanned in ((3, 3), (4, 3)):
        rows = [(i, t) for i, t in enumerate(texts[:n])]
        spark.createDataFrame(rows, "doc_id long, text string").write.mode("overwrite").parquet(f"{folder}/documents.parquet")
        found = {r.doc_id: (r.n_assign, r.spans) for r in secret_scan.document_secrets(spark, folder, ledger).collect()}
        assert found == {i: (1, "assign:0:21") if t and "password" in t else (0, "") for i, t in rows}
        assert spark.read.parquet(ledger).count() == scanned
