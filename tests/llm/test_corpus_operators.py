"""The corpus operators against brute-force versions and exact round trips, on small invented rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark import cloudpickle
from pyspark.sql import functions as F

from chatpulse.llm import archive, contamination, language, neighbours, passages, quality, repeats, sharding, simhash, text, tokens

DOCS = "doc_id long, text string, lang string, shard string, component long"


def words(seed: int, count: int, letters: str = "abcdefgh") -> str:
    """Invented words, the same for the same seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(count))


def frame(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, "xx", "mine", None) for k, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def odd_texts():
    passage = ". ".join(words(900 + k, 12) for k in range(6)) + "."
    long_text = words(1, 4000)
    return [
        None, "", " \n\t ", "one", "Ünï cödé 🚨 'tis   it's 12,5\n\n x", long_text, long_text, long_text[:-9] + "changed", "ab " * 900, "ab " * 900,
        words(2, 60) + " " + passage + " " + words(3, 50), words(4, 45) + " " + passage + " " + words(5, 70), words(6, 90), "\x00\x1c odd \x85 marks　here",
    ]


def test_jump_hash_matches_its_definition_and_moves_keys_only_to_the_new_shard(spark, odd_texts):
    def jump(key, shards):
        shard, after = -1, 0
        while after < shards:
            shard, key = after, (key * 2862933555777941757 + 1) % 2**64
            after = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
        return shard

    rows = sharding.assign_shards(spark.range(-200, 800).withColumnRenamed("id", "doc_id"), "doc_id", 24).collect()
    for row in rows:
        key = xxhash.xxh64_intdigest(row.doc_id.to_bytes(8, "little", signed=True), 42)
        assert (row.shard, row.grown_shard) == (jump(key, 24), jump(key, 25))
        assert row.grown_shard in (row.shard, 24)
    for shard in range(24):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert sharding.assign_shards(frame(spark, odd_texts), "doc_id").count() == len(odd_texts)
    assert sharding.assign_shards(frame(spark, []), "doc_id").count() == 0


def test_simhash_groups_match_brute_force(spark, odd_texts):
    texts = odd_texts + [words(7, 400) + f" {k}" for k in range(30)]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(frame(spark, texts)).collect()}
    prints = [simhash.fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    assert got == {k: (f"{p:016x}", group[k]) for k, p in enumerate(prints)}
    assert simhash.near_duplicates(frame(spark, [])).count() == 0


def test_trie_join_finds_every_close_pair():
    draw = np.random.default_rng(3)
    base = draw.integers(0, 2**63, 40).astype(np.uint64)
    values = np.unique(np.concatenate([base, *(base ^ np.uint64(1 << int(b)) for b in draw.integers(0, 62, 6))]))
    a, b = simhash.trie_pairs(values, None, 2)
    want = {(i, j) for i in range(len(values)) for j in range(i + 1, len(values)) if np.bitwise_count(values[i] ^ values[j]) <= 2}
    assert {(min(x), max(x)) for x in zip(a.tolist(), b.tolist())} == want


def test_neighbours_reach_nine_tenths_of_the_true_ones(spark):
    draw = np.random.default_rng(4)
    points = draw.normal(size=(600, 16))
    rows = [(k, p.tolist()) for k, p in enumerate(points)] + [(600, None), (601, [0.0] * 16), (602, [float("nan")] * 16), (603, [None] * 16)]
    vectors = neighbours.usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = neighbours.search(vectors, vectors.where("vec_id % 20 = 0")).collect()
    right = 0
    for query in range(0, 600, 20):
        distance = np.sqrt(((points - points[query]) ** 2).sum(1))
        distance[query] = np.inf
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r[0] for r in mine] == list(range(1, 11))
        assert np.allclose([r[2] for r in mine], distance[[r[1] for r in mine]])
        right += len({r[1] for r in mine} & set(np.argsort(distance)[:10].tolist()))
    assert right >= 0.9 * 300
    few = vectors.where("vec_id < 4")
    assert neighbours.search(few, few).count() == 12


def test_archive_round_trip_with_magic_inside_payloads(spark, tmp_path):
    fake = archive.MAGIC + "Content-Length: 3\r\n\r\nabc\r\n\r\n"
    payloads = ["a", None, "", "x" + fake + archive.MAGIC, "a", archive.MAGIC * 3, "é" * 9000, "é" * 9000, *(f"{k}" + "y" * 3000 for k in range(30))]
    pages = spark.createDataFrame([(k, None if k == 2 else f"http://x/\n{k}", p) for k, p in enumerate(payloads)], "page_id long, url string, html string")
    pages.coalesce(2).write.parquet(str(tmp_path / "pages.parquet"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        got = sorted(tuple(r) for r in archive.archived_pages(spark, str(tmp_path)).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    first: dict[str, int] = {}
    want = []
    for k, payload in enumerate(p or "" for p in payloads):
        digest = base64.b32encode(hashlib.sha1(payload.encode()).digest()).decode()
        original = first.setdefault(payload, k)
        want.append((k, len(payload.encode()), digest, "response" if original == k else "revisit", None if original == k else original))
    assert got == want


def without_repeated_strings(texts, length):
    """What is left of every text without the strings of ``length`` bytes that occur in two places."""
    data = [(t or "").encode() for t in texts]
    count: dict[bytes, int] = {}
    for text in data:
        for k in range(len(text) - length + 1):
            count[text[k : k + length]] = count.get(text[k : k + length], 0) + 1
    left = {}
    for doc_id, text in enumerate(data):
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - length + 1):
            if count[text[k : k + length]] > 1:
                gone[k : k + length] = True
        left[doc_id] = np.frombuffer(text, np.uint8)[~gone].tobytes()
    return left


def test_repeated_strings_match_brute_force(spark, odd_texts):
    got = {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(frame(spark, odd_texts), 60).collect()}
    assert got == without_repeated_strings(odd_texts, 60)
    assert repeats.remove_repeats(frame(spark, [])).count() == 0


def test_texts_around_a_common_notice_do_not_meet_in_one_task(spark, odd_texts, monkeypatch):
    most, match = 16, repeats._match

    def bounded(batches, length):
        def counted():
            seen = {}
            for batch in batches:
                for half in batch.column(0).to_pylist():
                    seen[half] = seen.get(half, 0) + 1
                    assert seen[half] <= most
                yield batch

        return match(counted(), length)

    notices = [words(800, 12)[:size] for size in (45, 70)]
    texts = odd_texts + [f"{words(k, 20)} {notices[k % 2]} {words(500 + k // 6, 20)}" for k in range(120)]
    monkeypatch.setattr(repeats, "BLOCK_CONTEXTS", most)
    monkeypatch.setattr(repeats, "_match", bounded)
    cloudpickle.register_pickle_by_value(repeats)
    try:
        got = {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(frame(spark, texts), 60).collect()}
    finally:
        cloudpickle.unregister_pickle_by_value(repeats)
    assert got == without_repeated_strings(texts, 60)


def test_passage_in_the_middle_of_other_text_is_cut_once(spark, odd_texts):
    found = passages.repeated_passages(frame(spark, odd_texts)).collect()
    assert (11, 10) in {(r.doc_id, r.kept_doc_id) for r in found}
    assert not {r.doc_id for r in found} & {0, 1, 2, 3, 4, 5, 10, 12, 13}
    kept = {r.doc_id: r.text for r in passages.without_repeats(frame(spark, odd_texts)).collect()}
    assert kept[12] == odd_texts[12] and kept[0] is None and len(kept) == len(odd_texts)
    assert kept[11].startswith(words(4, 45)) and len(kept[11]) < len(odd_texts[11]) - 200
    assert passages.repeated_passages(frame(spark, [])).count() == 0


def test_copied_words_are_cut_to_their_true_ends(spark):
    # made-up passages: one without any sentence end, one with short sentences, one that joins parts of two others
    plain, short = words(50, 70), " ".join(words(60 + k, 3) + "." for k in range(20))
    texts = [f"{words(k, 40)} {plain} {words(k + 10, 40)}" for k in (100, 101)] + [f"{words(k, 40)} {short} {words(k + 10, 40)}" for k in (102, 103)]
    texts += [" ".join(plain.split()[-30:] + short.split()[:30]), "ab " * 500]
    kept = [r.text.split() for r in passages.without_repeats(frame(spark, texts)).orderBy("doc_id").collect()]
    assert kept[0] == texts[0].split() and kept[2] == texts[2].split()
    assert kept[1] == (words(101, 40) + " " + words(111, 40)).split()
    assert kept[3] == (words(103, 40) + " " + words(113, 40)).split()
    assert kept[4] == [] and kept[5] == ["ab"] * 12


def test_removed_words_are_the_runs_that_occur_earlier(spark):
    # invented texts that share stretches of every length around the limit
    draw, shared = random.Random(8), [words(300 + k, 40).split() for k in range(4)]
    texts = []
    for k in range(40):
        stretch = draw.choice(shared)
        begin = draw.randrange(20)
        texts.append(words(400 + k, 30).split() + stretch[begin : begin + draw.randrange(8, 20)] + words(500 + k, 30).split())
    size, seen, left = passages.MIN_PASSAGE_WORDS, set(), {}
    for doc_id, text in enumerate(texts):
        runs = [tuple(text[k : k + size]) for k in range(len(text) - size + 1)]
        gone = {k + j for k, run in enumerate(runs) if run in seen for j in range(size)}
        seen.update(runs)
        left[doc_id] = [word for k, word in enumerate(text) if k not in gone]
    docs = frame(spark, [" ".join(text) for text in texts]).withColumn("cuts", F.lit(1)).withColumn("_cuts", F.lit(2))
    cut = passages.without_repeats(docs)
    assert cut.columns == docs.columns and any(len(left[k]) < len(texts[k]) for k in left)
    assert {r.doc_id: r.text.split() for r in cut.collect()} == left


def test_all_similar_sets_of_a_group_are_connected():
    draw = np.random.default_rng(9)
    rows = []
    for k in range(400):
        base = np.random.default_rng(k % 7).integers(0, 2**63, 5 + 4 * (k % 7))
        changed = draw.random(len(base)) < draw.choice([0, 0.05, 0.2])
        rows.append((k % 3, k % 2, 0, k, np.unique(np.where(changed, draw.integers(0, 2**63, len(base)), base)).tolist()))
    rows.sort(key=lambda row: row[:3])

    def components(links):
        label = list(range(400))
        for _ in range(2):
            for a, b in links:
                old, new = label[a], label[b]
                label = [new if x == old else x for x in label]
        return {frozenset(k for k in range(400) if label[k] == x) for x in label}

    near = lambda a, b: len(set(a) & set(b)) >= 0.8 * len(set(a) | set(b))
    want = {(a[3], b[3]) for a in rows for b in rows if a[3] < b[3] and a[:3] == b[:3] and near(a[4], b[4])}
    schema = pa.schema([("band", pa.int64()), ("low", pa.int32()), ("high", pa.int32()), ("content", pa.int64()), ("shingles", pa.list_(pa.int64()))])
    table = pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
    for size in (7, 90, 400):
        found = {tuple(sorted(r.values())) for b in passages._links_within(iter(table.to_batches(size))) for r in b.to_pylist()}
        assert found <= want and components(found) == components(want)
    assert len(want) > 400 and not list(passages._links_within(iter([])))


def test_a_filter_grows_with_its_members(spark):
    members = spark.range(2_000_000).select(F.xxhash64("id").alias("hash"))
    wanted = text.HashFilter(members, "hash")
    hashes = lambda first: spark.range(first, first + 50_000).select(F.xxhash64("id").alias("hash")).toPandas()["hash"].to_numpy().view(np.uint64)
    assert wanted(hashes(0)).all() and wanted(hashes(5_000_000)).mean() < 0.02


def test_benchmark_passages_are_found_despite_changed_words(spark):
    item = words(20, 40).split()
    changed = [w if k % 9 else "other" for k, w in enumerate(item)]
    texts = [words(21, 50) + " " + " ".join(item).upper() + " " + words(22, 9), " ".join(changed), words(23, 80), None, "", "six words make a short item now"]
    benchmark = spark.createDataFrame([(0, " ".join(item)), (1, None), (2, "six words make a short item"), (3, "too few words")], "item_id long, text string")
    found = contamination.contaminated(frame(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 0), (5, 2)}
    assert contamination.contaminated(frame(spark, texts), benchmark.limit(0)).count() == 0
    assert {r.doc_id for r in contamination.without_contamination(frame(spark, texts), benchmark).collect()} == {2, 3, 4}


def test_benchmark_passages_match_brute_force(spark):
    # invented items of 5 to 20 words, each hidden in a document with some of its words changed
    draw, items, texts = random.Random(12), [], []
    for k in range(160):
        item = words(2000 + k, 5 + k % 16).split()
        copy = list(item)
        for place in draw.sample(range(len(item)), min(len(item), draw.randrange(4))):
            copy[place] = f"changed{place}"
        items.append(item)
        texts.append(words(3000 + k, 20).split() + copy + words(4000 + k, 20).split())

    def holds(text, item):
        size = min(len(item), contamination.OVERLAP_WORDS)
        starts = ((i, j) for i in range(len(text) - size + 1) for j in range(len(item) - size + 1))
        return any(5 * sum(a == b for a, b in zip(text[i : i + size], item[j : j + size])) >= 4 * size for i, j in starts)

    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contamination.contaminated(frame(spark, [" ".join(t) for t in texts]), benchmark).collect()}
    want = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items) if holds(text, item)}
    assert found == want and 80 < len(want) < 160


def test_resampling_keeps_good_documents_and_rejects_junk(spark):
    usual, odd = words(1, 300).split(), words(2, 300, "xyz#!").split()
    good, junk = ([" ".join(random.Random(k).choices(own, k=80)) for k in range(n)] for own, n in ((usual, 400), (odd, 100)))
    labels = spark.createDataFrame([(k, int(k < 400), 0) for k in range(0, 500, 2)] + [(501, None, None)], "doc_id long, quality int, toxic int")
    docs = frame(spark, good + junk + [None, ""])
    kept = {r.doc_id for r in quality.resample(docs, labels).collect()}
    assert len(kept & set(range(400))) >= 392 and len(kept & set(range(400, 500))) <= 5
    assert quality.resample(docs, labels.limit(0)).count() == 502
    assert quality.resample(frame(spark, []), labels).count() == 0


def test_tokens_match_the_tokenizer_and_decode_to_the_text(spark, odd_texts):
    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANK_FILE))
    reference = tiktoken.Encoding("reference", pat_str=tokens.SPLIT, mergeable_ranks=tokens._tokens(ranks), special_tokens={})
    for row in tokens.decode(tokens.encode(frame(spark, odd_texts), ranks), ranks).collect():
        text = odd_texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == reference.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    assert tokens.encode(frame(spark, []), ranks).count() == 0


def test_languages_are_told_apart_on_held_out_texts(spark):
    texts = [words(k, 40, "abcde" if k % 2 else "vwxyz") for k in range(300)]
    model = language.train([t.encode()[:80] for t in texts[:200]], ["odd" if k % 2 else "even" for k in range(200)])
    found = {r.doc_id: r for r in language.identify(frame(spark, texts[200:] + [None, "", "12 !?"]), model).collect()}
    assert sum(found[k].lang_pred == ("odd" if k % 2 else "even") for k in range(100)) >= 98
    assert all(found[k].lang_pred == "und" and found[k].score == 0 for k in (100, 101, 102))
    assert all(0 <= r.score <= 1 for r in found.values())


def test_training_texts_are_those_with_the_smallest_hashes(spark):
    docs = frame(spark, [words(k // 3, 5) for k in range(300)] + [None, "12"]).repartition(5)
    marked = docs.where("text rlike '[a-h]'").select("text", F.xxhash64("text").alias("mark")).orderBy("mark").limit(50).collect()
    snippets, labels = language.training_snippets(docs, 50)
    assert sorted(snippets) == sorted(r.text.encode() for r in marked) and labels == ["xx"] * 50
    assert language.training_snippets(docs.limit(0)) == ([], [])
