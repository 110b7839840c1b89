"""Each corpus operator on small made-up documents, against brute force, an exact round trip or held-out labels."""

from __future__ import annotations

import base64
import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedwright.llm import (exact_dedup, host_reputation, language_id, mixing, near_dedup, packing, quality_rank, quality_rules,
                            suffix_dedup, warc)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, n long, bucket string"
rng = random.Random(4)
SOUNDS = {"en": ["the", "ing", "th", "er", "wh"], "fr": ["eau", "é", "oi", "que", "è"]}


def _prose(lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SOUNDS[lang], k=rng.randint(1, 5))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base = _prose("en", 120)
    edited = base.split()
    edited[60] = "changed"
    out = [None, "", " \n\t", "x", "one two", "12 34 ###", base, base, base.replace(" ", "\n"), " ".join(edited), "Prefix! " + base, "ha " * 400,
           _prose("fr", 30) + " " + base[100:400], "é\u2028\u0000 ß  end <|endoftext|> on", _prose("en", 9000)]
    return out + [_prose("en" if i % 2 else "fr", 60) for i in range(80)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 17 == 3 else ("fr" if t and "eau" in t else "en"), None if i % 13 == 5 else f"s{i % 3}", None, "x", 1, "y")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages(docs, nothing, texts):
    got, seen = {r.doc_id: r for r in suffix_dedup.remove_repeated_passages(docs).collect()}, set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        own, gone = [data[p:p + 50] for p in range(len(data) - 49)], np.zeros(len(data), bool)
        for p, passage in enumerate(own):
            if passage in seen:
                gone[p:p + 50] = True
        seen.update(own)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        assert tuple(got[i]) == (i, len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    assert suffix_dedup.remove_repeated_passages(nothing).isEmpty()


def test_exact_duplicates(docs, nothing, texts):
    got = {r.doc_id: r for r in exact_dedup.duplicate_groups(docs, F.col("doc_id") % 2 == 0).collect()}
    plain = ["".join(c for c in t or "" if c not in exact_dedup.BLANKS) for t in texts]
    for i, text in enumerate(plain):
        group = [j for j, other in enumerate(plain) if other == text]
        keep = min(group, key=lambda j: (-len(texts[j] or ""), j))
        assert tuple(got[i]) == (i, keep, len(group), keep == i, hashlib.sha256(text.encode()).hexdigest())
    assert exact_dedup.drop_duplicates(docs, F.lit(None).cast("boolean")).columns == docs.columns
    assert exact_dedup.duplicate_groups(nothing, F.lit(True)).isEmpty()


def test_fuse_filter_has_no_false_negatives():
    keys = np.random.default_rng(1).choice(2**60, 3000, replace=False).astype(np.uint64)
    for n in (0, 1, 2, 50, 2000):
        built = exact_dedup.build_fuse_filter(keys[:n])
        assert exact_dedup.in_fuse_filter(keys[:n], *built).all() and exact_dedup.in_fuse_filter(keys[n:], *built).mean() < 0.01


def test_near_duplicates(docs, nothing, texts):
    sets = []
    for text in texts:
        words = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = [w for w in __import__("re").split(r"[\x20\x09-\x0D]+", words) if w]
        sets.append(set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} - {()})
    root = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    got = {r.doc_id: tuple(r)[1:] for r in near_dedup.near_duplicates(docs, width=2).collect()}
    assert got == {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}
    assert near_dedup.near_duplicates(nothing).isEmpty()


def test_repeated_passages_over_many_ranges(docs, monkeypatch):
    columns = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    whole = sorted(suffix_dedup.remove_repeated_passages(docs).select(columns).collect())
    monkeypatch.setattr(suffix_dedup, "RANGE_BYTES", 3_000)
    monkeypatch.setattr(suffix_dedup, "MERGE_BYTES", 2_000)
    assert sorted(suffix_dedup.remove_repeated_passages(docs).select(columns).collect()) == whole


def test_starts_of_neighbouring_passages_take_little_space():
    start = np.concatenate([np.arange(900, 5000), np.arange(7, 4000)])
    ids = np.repeat([3, 8], [4100, 3993])
    packed = suffix_dedup._pack_passages(start.astype(np.uint64) // 2000 % 2, ids, np.zeros(len(start), np.uint64), start)
    table = pa.Table.from_batches([packed])
    assert sorted(zip(suffix_dedup._unpack(table, 7)[0], suffix_dedup._starts(table.column("steps")))) == sorted(zip(ids, start))
    assert len(zlib.compress(b"".join(table.column("steps").to_pylist()))) < len(start) / 10


@pytest.mark.parametrize("block, depth", [(2000, 5), (150, 5), (150, 0)], ids=["whole lists", "split lists", "pairs of blocks"])
def test_near_duplicates_within_a_template(spark, monkeypatch, block, depth):
    monkeypatch.setattr(near_dedup, "BLOCK_MEMBERS", block)
    monkeypatch.setattr(near_dedup, "DEPTH", depth)
    # Made-up texts: all share a template but for nine words, and 150 of them have a near copy.
    draw = random.Random(1)

    def edited(words, edits):
        words = list(words)
        for at in draw.sample(range(len(words)), edits):
            words[at] = f"e{draw.random()}"
        return words

    texts = [edited([f"t{i}" for i in range(200)], 9) for _ in range(600)]
    texts += [edited(texts[i], 10) for i in range(150)]
    sets = [set(zip(words, words[1:])) for words in texts]
    linked = [(j, i) for i in range(len(sets)) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    assert linked == [(i, 600 + i) for i in range(150)]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs, width=2).collect()}
    assert got == {i: i - 600 if i >= 600 else i for i in range(750)}


def test_near_duplicates_that_signatures_miss(spark, monkeypatch):
    # Made-up texts: 40 pairs that just meet the threshold, with signatures that never agree.
    monkeypatch.setattr(near_dedup, "MATCHES", near_dedup.COORDINATES)
    pairs = []
    for i in range(40):
        words = [f"w{i}-{j}" for j in range(3 * i + 5)]  # 3i + 4 shingles
        pairs += [words, words + [f"more{i}-{j}" for j in range((3 * i + 4) // 4)]]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(pairs)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs, width=2).collect()}
    assert got == {i: i - i % 2 for i in range(80)}


def test_shingles_of_few_documents_count_as_more_frequent_than_those_of_one(spark):
    texts = [f"own{i} word{i} both{i % 20_000 if i % 20_000 < 100 else i} share" for i in range(60_000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    levels = near_dedup._frequency_levels(docs, 2)
    level = lambda shingles: levels[(near_dedup.shingle_sets(pa.array(shingles), 2)[1] % np.uint64(near_dedup.LEVELS)).astype(np.int64)]
    assert level([f"both{i} share" for i in range(100)]).min() > np.median(level([f"own{i} word{i}" for i in range(100)]))


def test_languages(docs, nothing, texts):
    model = language_id.fit_language_model(docs, F.col("doc_id") % 3 != 1)
    got = {r.doc_id: r for r in language_id.identify_language(docs, model).collect()}
    assert all(got[i].lang_pred == "und" and got[i].rejected for i in (0, 1, 2, 5))
    held = [i for i in range(15, len(texts)) if i % 3 == 1]
    assert np.mean([got[i].lang_pred == ("en" if i % 2 == 0 else "fr") for i in held]) > 0.95
    unlearnt = language_id.fit_language_model(nothing)
    assert {r.lang_pred for r in language_id.identify_language(docs, unlearnt).collect()} == {"und"}


def test_quality_scores(spark, docs, nothing, texts):
    noisy = docs.filter("doc_id >= 15").withColumn("text", F.when(F.col("doc_id") % 4 == 0, F.replace("text", F.lit(" "), F.lit("### "))).otherwise(F.col("text")))
    labels = noisy.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    model = quality_rank.fit_quality_model(noisy, labels, F.col("doc_id") < 60)
    held = quality_rank.score_quality(noisy, model).filter("doc_id >= 60").collect()
    assert all((r.score >= quality_rank.CUT) == (r.doc_id % 4 != 0) for r in held)
    flat = quality_rank.fit_quality_model(nothing, labels, F.lit(True))
    assert quality_rank.score_quality(docs, flat).select("score").distinct().count() == 1


def test_quality_rules(docs, nothing, texts):
    got = {r.doc_id: r for r in quality_rules.judge_quality(docs).collect()}
    assert len(got) == len(texts) and got[0].base_failed and not got[0].kept
    assert (got[11].n_words, got[11].n_repeat_words, got[11].base_failed) == (400, 400, True)
    assert (got[5].word_chars, got[5].n_symbols) == (7, 3) and got[14].n_words == 9000
    assert quality_rules.judge_quality(nothing).isEmpty()
    assert not any(r.kept for r in quality_rules.judge_quality(docs.filter("doc_id < 3")).collect())


def test_junk_that_makes_up_a_third_of_a_source_is_dropped(spark):
    # Made-up texts: plain prose, and junk of one kind full of capitals, digits and symbols.
    draw = random.Random(5)
    word = lambda letters, low, high: "".join(draw.choices(letters, k=draw.randint(low, high)))
    rows = [(i, " ".join(word("ABCDEF0123456789#$%", 5, 14) if i % 3 == 0 else word("aeinorst", 2, 8) for _ in range(draw.randint(80, 200))), "en", "s")
            for i in range(600)]
    judged = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert not any(r.base_failed for r in judged)
    assert not any(r.kept for r in judged if r.doc_id % 3 == 0)
    assert sum(r.kept for r in judged if r.doc_id % 3) >= 396


def test_urls(spark):
    pages = spark.createDataFrame([(1, "HTTP://A.Example.org/es/1?x"), (2, "http://example.org"), (3, None), (4, "no scheme"), (5, "x://bad.test/p#f"),
                                   (6, "x://notexample.org/es/")], "page_id long, url string")
    outcomes = spark.createDataFrame([("bad.test", 1)] * 60 + [("good.test2", 0)] * 60 + [(None, 1), ("x.y", None)], "host string, bad int")
    rules = {"org/": "allow", "example.org/es/": "block"}
    got = {r.page_id: tuple(r)[1:5] for r in host_reputation.judge_urls(pages, outcomes, rules).collect()}
    assert got == {1: ("a.example.org", "/es/1", "example.org/es/", "block"), 2: ("example.org", "", None, "allow"), 3: ("", "", None, "allow"),
                   4: ("", "", None, "allow"), 5: ("bad.test", "/p", None, "block"), 6: ("notexample.org", "/es/", "org/", "allow")}
    assert host_reputation.judge_urls(pages, outcomes.limit(0), rules).filter("verdict = 'allow'").count() == 5


def test_hosts_without_labels_are_judged_by_what_stands_above(spark):
    # Made-up hosts: those of one domain and of one suffix are bad, all others good.
    outcomes = [(f"h{i}.{name}", bad) for i in range(5) for name, bad in (("bad.com", 1), ("good.com", 0), ("fine.com", 0), ("fair.org", 0))
                for _ in range(20)] + [(f"www.d{i}.evil", 1) for i in range(5) for _ in range(20)]
    urls = ["new.bad.com", "new.good.com", "new.evil", "new.org", "h1.bad.com", "h1.good.com", "new.other"]
    pages = spark.createDataFrame([(i, f"http://{u}/") for i, u in enumerate(urls)], "page_id long, url string")
    judged = host_reputation.judge_urls(pages, spark.createDataFrame(outcomes, "host string, bad int"), {})
    assert {r.host for r in judged.collect() if r.verdict == "block"} == {"new.bad.com", "new.evil", "h1.bad.com"}
    # One label for each host tells nothing of how far hosts differ.
    single = spark.createDataFrame([("a.x", 0), ("b.y", 1)], "host string, bad int")
    assert host_reputation.judge_urls(pages, single, {}).count() == len(urls)


def test_archives_round_trip(spark, scratch):
    long = "<p>é</p>" * 40
    pages = spark.createDataFrame([(3, "http://a/ b\n", long), (1, None, long), (2, "u", None), (4, "u", ""), (5, "u", "short"), (6, "u", "short")],
                                  "page_id long, url string, html string")
    warc.write_archives(warc.page_records(pages), f"{scratch}/archives", warc.train_dictionary(pages, "html", "page_id"))
    got = {r.record_id[9:]: r for r in warc.read_archives(spark, f"{scratch}/archives").collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in got.items()} == {
        "1": ("response", None, 360), "3": ("revisit", "urn:page:1", 360), "2": ("response", None, 0), "4": ("response", None, 0),
        "5": ("response", None, 5), "6": ("response", None, 5)}
    assert got["1"].payload.decode() == long and got["3"].payload_digest == got["1"].payload_digest
    # A deliberately damaged record.
    assert "error" in warc.parse_record(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort\r\n\r\n")
    assert list(warc._frames(memoryview(b"\x50\x2a\x4d\x18\xff")))[0][2] == "archive is cut off"


def _standard_record(digest: str | None, record_id: str = "<urn:uuid:1>") -> bytes:
    # A record as other crawlers write them, made up for the test.
    block = b"HTTP/1.1 200 OK\r\nServer: s\r\n\r\nhello"
    head = {"WARC-Type": "response", "WARC-Record-ID": record_id, "WARC-Date": "2021-01-05T00:00:00Z", "WARC-Payload-Digest": digest,
            "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    return b"WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items() if v).encode() + b"\r\n" + block + b"\r\n\r\n"


def test_records_of_other_crawlers():
    sha1 = hashlib.sha1(b"hello")
    for digest in (f"sha1:{base64.b32encode(sha1.digest()).decode()}", f"sha1:{sha1.hexdigest()}", "blake3:00", None):
        record = warc.parse_record(_standard_record(digest))
        assert (record.get("error"), record["payload"], record["payload_bytes"]) == (None, b"hello", 5)
    assert warc.parse_record(_standard_record("sha1:" + "A" * 32))["error"] == "payload does not fit its length or digest"
    assert warc.parse_record(_standard_record(None, ""))["error"] == "record lacks warc-record-id"


def test_packing(docs, nothing, texts):
    from feedwright.llm.queries import tokenizer_json
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(tokenizer_json())
    ids = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, packing.END_ID], "<u4") for t in texts]
    rows = packing.pack_documents(docs, tokenizer_json(), length=256).collect()
    assert sum(r.length for r in rows) == sum(map(len, ids))
    assert all(r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes()) for r in rows)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0) and r.offset + r.length <= 256
        ends[r.sequence_id] = r.offset + r.length
    assert packing.pack_documents(nothing, tokenizer_json()).isEmpty()


def test_new_words_are_encoded_together():
    from feedwright.llm.queries import tokenizer_json
    draw = random.Random(1)
    signs = [" ", " ", "  ", "\n", "\t", "\r\n", "\u00a0", "\u2003", "\x1c", "\0", "a", "b", "'s", "1", "!", "é", "日本", "😀", "<|endoftext|>"]
    texts = ["".join(draw.choices(signs, k=draw.randrange(12))) for _ in range(3000)] + [" ".join(f"word{i}" for i in range(5000))]
    encoder, asked = packing.Encoder(tokenizer_json()), []
    plain = encoder.tokenizer

    class Counted:
        def encode_batch_fast(self, texts, **options):
            asked.extend(texts)
            return plain.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counted()
    assert list(encoder.encode(texts)) == [np.array(plain.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    asked.clear()
    assert len(list(encoder.encode([" ".join(f"other{i}" for i in range(5000))]))) == 1
    assert len(asked) < 10


def test_patterns_cover_the_demand_with_few_sequences():
    # No size is above half a sequence, so the total size alone bounds how few sequences can do.
    demand = np.random.default_rng(2).integers(0, 200, 30)
    patterns = packing.packing_patterns(demand, 64)
    covered = sum(n * p for n, p in patterns)
    assert (covered >= demand).all() and all((p * np.arange(1, 31)).sum() <= 64 for _, p in patterns)
    assert sum(n for n, _ in patterns) <= 1.02 * (demand * np.arange(1, 31)).sum() / 64 + 60


def test_mixing_follows_weights_and_hands_shortages_to_siblings(spark, nothing):
    rows = [(i, "a b c d e", lang, source) for i, (lang, source) in enumerate([("en", "s1")] * 400 + [("en", "s2")] * 20 + [("fr", "s3")] * 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    chosen = mixing.mix_sources(docs, ["lang", "source"], {("en",): 1, ("fr",): 1}, share=0.5, epochs=2)
    used = {(r.lang, r.source): r.t for r in chosen.groupBy("lang", "source").agg(F.sum("tokens").alias("t")).collect()}
    # 2050 tokens: half to each language; s2 has room for 200 only, so its sibling s1 takes the rest.
    assert abs(used["fr", "s3"] - 1025) <= 5 and abs(used["en", "s2"] - 200) <= 5 and abs(used["en", "s1"] - 825) <= 5
    assert chosen.groupBy("doc_id", "epoch").count().filter("count > 1").isEmpty()
    assert mixing.mix_sources(nothing, ["lang", "source"], {}).isEmpty()


def test_no_budget_is_set_aside_for_a_weight_of_zero(spark):
    rows = [(i, "a b c d e", lang, source) for i, (lang, source) in enumerate([("en", "s1")] * 40 + [("en", "s2")] * 400 + [("fr", "s3")] * 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    chosen = mixing.mix_sources(docs, ["lang", "source"], {("en",): 3, ("fr",): 1, ("en", "s2"): 0}, share=0.4, epochs=1)
    used = {(r.lang, r.source): r.t for r in chosen.groupBy("lang", "source").agg(F.sum("tokens").alias("t")).collect()}
    # 1680 tokens: English has room for the 200 of s1 only, so French takes the rest.
    assert used["en", "s1"] == 200 and abs(used["fr", "s3"] - 1480) <= 5 and ("en", "s2") not in used


@pytest.mark.parametrize("archived", [0, 10])
def test_screening_groups_grow_with_the_arriving_batch(spark, monkeypatch, archived):
    monkeypatch.setattr(exact_dedup, "FILTER_KEYS", 50)
    seen = []
    screen = exact_dedup.screen
    monkeypatch.setattr(exact_dedup, "screen", lambda groups, filters, buckets: seen.append(buckets) or screen(groups, filters, buckets))
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    assert exact_dedup.duplicate_groups(docs, F.col("doc_id") < archived).filter("kept").count() == 1000
    assert seen == [21]
