"""The corpus operators against plain-Python versions of their rules, on small rows with odd ones among them."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from moodgauge.llm import token_counts
from moodgauge.llm.components import connected_components
from moodgauge.llm.embedding_dedup import draw_vectors, embedding_groups, index_pairs
from moodgauge.llm.exact_dedup import exact_groups, text_names
from moodgauge.llm.language import SAMPLE_LETTERS, CrossParser, language_finder, learn_languages
from moodgauge.llm.line_dedup import LineRuns, drop_repeated_lines
from moodgauge.llm.mixing import mix_counts
from moodgauge.llm.packing import pack_documents
from moodgauge.llm.simhash import fingerprint_links, simhash_groups
from moodgauge.llm.tokens import WordTokenizer
from moodgauge.llm.url_filters import filter_captures
from moodgauge.llm.warc import _order, capture_index, merge_runs, write_archives
from tests.llm import plain

LINE = "Please read the terms of use before you go on."
SENTENCE = "the quick brown fox jumps over the lazy dog while seven wise owls watch from an old oak tree at night"
# Made-up texts: nulls, blanks, copies, near copies, other scripts, a special token's name and a very long text.
TEXTS = [
    None, "", " \t\n", "one", "one two three", SENTENCE, SENTENCE.upper(), SENTENCE.replace(" ", "\n"), SENTENCE + "  ",
    SENTENCE + " again", f"{LINE}\nfirst", f"  {LINE.upper()}\t\nsecond\n\n", f"{LINE}\n{LINE}\nthird", "É" * 25, "é" * 25,
    "Größe naïve ÇA 12,5% 'tis it's dogs' “so” <|endoftext|> x  y z\x1cq ǅ", "日本語 のテキスト です。", "a" * 40_000,
    " ".join(f"word{i % 997}" for i in range(300_000)), "!!! ... 123",
]
# The added columns clash with names that operators use inside.
SCHEMA = "name string, doc_id long, text string, source string, kept int, row string, bits string, count int, lang string"


@pytest.fixture(scope="module")
def documents(spark):
    rows = [("x", i, text, [None, "b", "a", "ü"][i % 4], 1, "r", "b", 3, "en") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(frame):
    return Counter(tuple(row) for row in frame.collect())


def test_simhash_groups(documents, empty):
    assert rows(simhash_groups(documents)) == Counter(plain.simhash_groups(enumerate(TEXTS)))
    assert rows(simhash_groups(documents.union(documents))) == Counter({r: 2 for r in plain.simhash_groups(enumerate(TEXTS))})
    assert not rows(simhash_groups(empty))


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(10, 60)] + [(5, 3), (3, 5), (7, 7), (None, 2)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(chain, "a long, b long")).collect()))
    assert found == {i: 10 for i in range(11, 61)} | {5: 3}


def test_exact_groups(documents, empty):
    assert rows(exact_groups(documents)) == Counter(plain.exact_groups(enumerate(TEXTS)))
    assert not rows(exact_groups(empty))


def test_block_names_are_equal_exactly_for_equal_texts(spark):
    texts = ["", "a", "ab", "abc", "abcd", "abcdabcd", "abcdabce", "abcdabcdabcd", "abcdabcd" * 3, "abcdabcd" * 3, "abcd"]
    frame = spark.createDataFrame(list(enumerate(texts)), "owner long, body string").withColumn("body", F.col("body").cast("binary"))
    names = dict(map(tuple, text_names(frame, block=2).collect()))
    assert all((names[i] == names[j]) == (a == b) for i, a in enumerate(texts) for j, b in enumerate(texts))


def test_repeated_lines(documents, empty):
    found = drop_repeated_lines(documents).select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256))
    assert rows(found) == Counter(plain.line_rest(list(enumerate(TEXTS))))
    assert not rows(drop_repeated_lines(empty))


def test_runs_are_compacted_by_level(spark):
    runs = LineRuns()
    for batch in range(4, -1, -1):
        runs.add(spark.createDataFrame([(batch, 1, 1), (batch, batch, 2)], "doc_id long, high long, low long"))
    assert [len(level) for level in runs.levels] == [1, 1]
    assert (1, 1, 5, 4) in rows(runs.entries())


@pytest.mark.parametrize("batches", [1, 9])
def test_number_of_line_batches_changes_nothing(spark, batches):
    # Made-up texts: line k is in every k-th document, some documents hold it twice, and one row comes twice.
    texts = [(i * 7, "\n".join(f"a line that repeats, number {k}" for k in [*range(1, 30), 5] if i % k == 0)) for i in range(60)]
    frame = spark.createDataFrame([*texts, texts[8]], "doc_id long, text string")
    found = drop_repeated_lines(frame, batches=batches).select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256))
    want = Counter(plain.line_rest(texts))
    assert rows(found) == want + Counter([x for x in want if x[0] == texts[8][0]])


def test_fingerprint_links_are_complete(spark):
    draw = random.Random(5)
    prints = [draw.getrandbits(64) for _ in range(40)]
    prints += [bits ^ sum(1 << i for i in draw.sample(range(64), draw.randrange(1, 7))) for bits in prints for _ in range(4)]
    signed = [bits - (1 << 64) if bits >> 63 else bits for bits in prints]
    frame = spark.createDataFrame(list(enumerate(signed)), "doc_id long, bits long")
    for most in (0, 4):
        near = {(i, j) for i, j in combinations(range(len(prints)), 2) if 0 < (prints[i] ^ prints[j]).bit_count() <= most}
        assert {tuple(sorted(x)) for x in fingerprint_links(frame, most).collect()} == near


def test_embedding_groups(spark):
    draw = np.random.default_rng(1)
    base = draw.normal(size=(60, 16))
    vectors = [*base, *(base[:30] + draw.normal(size=(30, 16)) * 0.05), *base[:5], base[0] * 2, np.zeros(16)]
    vectors = [v.tolist() for v in vectors] + [None, [], [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    frame = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, copies string")
    found, wanted = rows(embedding_groups(frame)), Counter(plain.vector_groups([(i, v or None) for i, v in enumerate(vectors)]))
    assert sum(r[1] for r in found) >= 0.9 * sum(r[1] for r in wanted) > 0
    assert sum((found & wanted).values()) >= 0.9 * len(vectors)
    assert not rows(embedding_groups(frame.limit(0)))


def test_close_vectors_with_a_common_direction_are_found(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(1_500, 64)) * np.sqrt(0.51 / 64) + np.eye(64)[0] * 0.7
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    across = draw.normal(size=base.shape)
    across -= (across * base).sum(axis=1, keepdims=True) * base
    across /= np.linalg.norm(across, axis=1, keepdims=True)
    cosine = draw.uniform(0.951, 0.97, size=(len(base), 1))
    vectors = np.vstack([base, cosine * base + np.sqrt(1 - cosine**2) * across])
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    links = embedding_groups(frame).agg(F.sum("n_links")).first()[0]
    assert 0.97 * len(vectors) <= links <= len(vectors)


def test_lists_that_outgrow_their_table_are_not_broadcast(spark):
    table = spark.range(9).selectExpr("id vector", "64 length", "id code", "id doc_id", "id bits", "id node")
    groups = connected_components(spark.range(9).selectExpr("id a", "id + 1 b"))
    for joined in (index_pairs(table), fingerprint_links(table, 4), table.join(groups, "node")):
        assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()


def test_drawn_vectors_have_the_smallest_hashes(spark):
    table = spark.range(3_000).selectExpr("id vector", "array(double(id), 1.0D) embedding").withColumn("hash", F.xxhash64("embedding"))
    for sample in (500, 5_000):
        want = [row.embedding for row in table.orderBy("hash").limit(sample).collect()]
        assert [v.tolist() for v in draw_vectors(table, sample)] == want


def test_archives_round_trip(spark, tmp_path):
    pages = [(i, None if i == 3 else f"http://www.h{i % 3}.example.org/p?q={i}", html) for i, html in enumerate(TEXTS)]
    pages += [(90, "not a url\r\n", "WARC/1.1\r\n\r\n\r\n"), (91, "http://[bad", TEXTS[5])]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    write_archives(frame.repartition(4), str(tmp_path / "a"), records_per_archive=3)
    index = capture_index(spark, str(tmp_path / "a"))
    found = rows(index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))
    assert found == Counter(plain.archived([(i, html) for i, _, html in pages]))
    keys = [r.url_key for r in index.collect()]
    assert keys == sorted(keys)
    write_archives(frame.limit(0), str(tmp_path / "b"))
    assert not rows(capture_index(spark, str(tmp_path / "b")))


def test_archives_hold_times_in_utc(spark, tmp_path):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        pages = spark.createDataFrame([(1, "http://a.example/", "x")], "page_id long, url string, html string")
        write_archives(pages, str(tmp_path / "a"), F.timestamp_seconds(F.lit(1_000_000_000)))
        assert capture_index(spark, str(tmp_path / "a")).first().captured_at == "2001-09-09T01:46:40Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_merging_many_runs_loses_nothing(spark, tmp_path):
    entries = [(f"k{i * 7919 % 1000:04}", "t", i, "a", i) for i in range(2_000)]
    runs = [sorted(entries[i::7], key=_order) for i in range(7)] + [[]]
    assert list(merge_runs(runs)) == sorted(entries, key=_order)
    many = spark.range(25_000).select(F.col("id").alias("page_id"), F.lit("http://a.example/").alias("url"), F.lit("x").alias("html"))
    write_archives(many, str(tmp_path / "m"))
    assert capture_index(spark, str(tmp_path / "m")).select("page_id").distinct().count() == 25_000


def test_languages_of_held_out_texts(spark, data_root, documents):
    texts = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).where("lang is not null")
    held_out = F.col("doc_id") % 4 == 2
    find = language_finder(learn_languages(texts.where(~held_out)))
    judged = texts.where(held_out).select("lang", find("text")["lang_pred"].alias("found"))
    assert judged.where("lang = found").count() >= 0.97 * judged.count()
    found = {r.doc_id: r.found for r in documents.select("doc_id", find("text").alias("found")).collect()}
    assert all(0 <= r.score <= 1 for r in found.values())
    for i, text in enumerate(TEXTS):
        assert (found[i].lang_pred == "und") == (not any(c.isalpha() for c in text or ""))
    nothing = language_finder(learn_languages(texts.limit(0)))
    assert {r[0] for r in documents.select(nothing("text")["lang_pred"]).collect()} == {"und"}


def test_languages_are_learned_from_all_drawn_texts(spark):
    # Made-up texts: each repeats a word of its own, and a third begin with the same long header.
    names = [f"m{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(200)]
    header = " ".join(f"a{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(300))
    texts = [(header * (i % 3 == 0) + f" {name}" * 300, "en") for i, name in enumerate(names)]
    sample = learn_languages(spark.createDataFrame(texts, "text string, lang string"))["en"]
    assert len(sample) <= SAMPLE_LETTERS and sample.count(header[:100]) <= 2
    assert len(set(names) & set(sample.split())) >= 160


def test_mixture_meets_its_targets(spark, empty):
    texts = [(i, "word " * (i % 50), [None, "a", "b", "ü", "c"][min(i % 9, 4)]) for i in range(3_000)]
    frame = spark.createDataFrame(texts, "doc_id long, text string, source string")
    quality = spark.createDataFrame([(i, 4.0) for i in range(0, 3_000, 2)], "doc_id long, weight double")
    found = mix_counts(frame, quality).collect()
    assert found == mix_counts(frame, quality).collect() or Counter(found) == Counter(mix_counts(frame, quality).collect())
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in found:
        assert r["size"] == plain.words(texts[r.doc_id][1]) and 0 <= r.copies <= 2
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
    wanted = plain.targets(sizes)
    assert all(plain.close(r.target, wanted[r.source]) for r in found)
    assert all(abs(taken[s] - wanted[s]) <= 25 for s in sizes)
    assert not rows(mix_counts(empty))


def test_token_counts(documents, empty, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    wanted = Counter((i, len((t or "").encode()), len(plain.token_ids(path, t))) for i, t in enumerate(TEXTS))
    for common in (0, 50, token_counts.COMMON):
        assert rows(token_counts.count_tokens(documents, path, common)) == wanted
    assert not rows(token_counts.count_tokens(empty, path))


def test_packing(documents, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(documents.union(documents.where("doc_id = 5")), path, rates={"a": 3.0}, length=256, window_sequences=4).collect()
    wanted = {i: plain.token_ids(path, t, end=[2]) for i, t in enumerate(TEXTS)}
    covered, sequences = Counter(), defaultdict(list)
    for p in pieces:
        assert np.frombuffer(p.ids, f"<u{p.width}").tolist() == wanted[p.doc_id][p.start : p.start + p.length]
        assert p.doc_tokens == len(wanted[p.doc_id])
        covered.update((p.doc_id, t) for t in range(p.start, p.start + p.length))
        sequences[p.sequence_id].append((p.offset, p.length))
    assert covered == Counter({(i, t): 1 + (i == 5) for i, ids in wanted.items() for t in range(len(ids))})
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert not rows(pack_documents(empty, path))


def test_words_of_a_batch_are_tokenized_once(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Made-up texts, one with broken UTF-8.
    texts = [*((t or "").encode() for t in TEXTS), b"x\xff\xfe y\xc3", b"Stop, stop! STOP?"]
    words, seen = WordTokenizer(path), []
    part_ids = words._part_ids
    monkeypatch.setattr(words, "_part_ids", lambda parts: seen.extend(parts.to_pylist()) or part_ids(parts))
    found = words.encode(pa.array([b"left out", *texts, None])[1:]).to_pylist()
    assert [np.frombuffer(x, words.kind).tolist() for x in found] == [plain.token_ids(path, t.decode("utf-8", "replace")) for t in [*texts, b""]]
    seen = [part for part in seen if part]
    assert seen.count("stop") == 1 and len(seen) == len(set(seen))


def test_packing_leaves_documents_whole_and_mixes_sources(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Made-up texts: a rare source with short documents, a common one with a very long text.
    texts = [(i, "green hills " * (9000 if i == 5 else 5 + i % 90), "rare" if i % 25 == 0 else ["b", "c", "c"][i % 3]) for i in range(2_000)]
    frame = spark.createDataFrame(texts, "doc_id long, text string, source string").repartition(3)
    pieces = pack_documents(frame, path, length=512, window_sequences=8).collect()
    sources, cuts = {i: s for i, _, s in texts}, Counter(p.doc_id for p in pieces)
    assert all(cuts[p.doc_id] <= (p.doc_tokens + 510) // 512 + 1 for p in pieces)
    tokens = {p.doc_id: p.doc_tokens for p in pieces}
    whole = sum(tokens.values())
    assert len({p.sequence_id for p in pieces}) == -(-whole // 512)
    share = Counter()
    for i, n in tokens.items():
        share[sources[i]] += n
    # At the end of each window, a source has had its share of all tokens so far, give or take a document and a window.
    longest = {s: max(tokens[i] for i in tokens if sources[i] == s) for s in share}
    taken, done = Counter(), 0
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        taken[sources[p.doc_id]] += p.length
        done += p.length
        assert abs(taken[sources[p.doc_id]] - done * share[sources[p.doc_id]] / whole) <= max(longest.values()) + 8 * 512


def test_large_alphabets_take_little_memory():
    draw = np.random.default_rng(2)
    sample = {name: "".join(map(chr, first + draw.integers(0, size, 24_000))) for name, first, size in (("x", 0x4E00, 7_000), ("y", 0xAC00, 5_000))}
    parser = CrossParser(sample)
    assert sum(table.nbytes for tables in parser.steps for table in tables) < 20_000_000
    found, _ = parser.identify(pd.Series([text[300:700].encode() for text in sample.values()]))
    assert found == ["x", "y"]


def test_cross_parsing_counts_phrases():
    sample = "abcabdacbbca abba"
    parser = CrossParser({"x": sample})
    draw = np.random.default_rng(1)
    for _ in range(50):
        text = "".join(draw.choice(list("abcd "), 40)).strip()
        text, phrases, at = " ".join(text.split()), 0, 0
        while at < len(text):
            length = 1
            while at + length < len(text) and text[at : at + length + 1] in sample:
                length += 1
            at, phrases = at + length, phrases + 1
        counted, letters = np.zeros((1, 1)), np.zeros(1, np.int64)
        parser._count([(0, parser._coded(text))], counted, letters)
        assert counted[0, 0] == phrases and letters[0] == len(text.replace(" ", ""))


def test_url_lists_hold_for_their_time_only(spark):
    entries = spark.createDataFrame([
        ("spam", "Bad.example", "2026-05-02 00:00:00", True), ("spam", "bad.example", "2026-05-04 00:00:00", False),
        ("spam", "bad.example", "2026-05-05 00:00:00", True), ("adult", "ok.example/x/", "2026-05-01 00:00:00", True),
        ("adult", None, "2026-05-01 00:00:00", True),
    ], "list string, rule string, at string, listed boolean").withColumn("at", F.to_timestamp("at"))
    pages = [
        (1, "http://www.bad.example/a", "2026-05-01 12:00:00", None), (2, "HTTP://u@WWW.bad.example:80/a", "2026-05-02 00:00:00", "bad.example"),
        (3, "http://bad.example", "2026-05-04 00:00:00", None), (4, "http://bad.example?x", "2026-05-06 00:00:00", "bad.example"),
        (5, "http://ok.example/x/y#z", "2026-05-06 00:00:00", "ok.example/x"), (6, "http://ok.example/xy", "2026-05-06 00:00:00", None),
        (7, "http://notbad.example/", "2026-05-06 00:00:00", None), (8, None, "2026-05-06 00:00:00", None), (9, "http://bad.example", None, None),
        (9, "http://bad.example", None, None),
    ]
    captures = spark.createDataFrame([p[:3] for p in pages], "page_id long, url string, fetched_at string")
    found = filter_captures(captures, entries)
    assert rows(found.select("page_id", "blocked", "rule")) == Counter((i, rule is not None, rule) for i, _, _, rule in pages)
    assert not rows(filter_captures(captures.limit(0), entries))
