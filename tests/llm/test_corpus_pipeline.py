"""The pipeline's stages on rows with repeated and missing ids, and the whole run."""

from __future__ import annotations

import os
from collections import Counter

import corpus_pipeline
from moodgauge.session import checkpoint_root
from tests.llm import plain

# Made-up texts without any words in common.
APPLES, BOATS, CLOUDS = (" ".join(f"{word}{i}" for i in range(40)) for word in ("apple", "boat", "cloud"))
SCHEMA = "doc_id long, text string, lang string, number int"


def stage_rows(spark, stage, rows):
    docs = spark.createDataFrame([(*row, 7) for row in rows], SCHEMA).repartition(3)
    found = stage(spark, docs, "")
    assert found.columns == docs.columns
    return Counter(tuple(row)[:3] for row in found.collect())


def test_dedup_keeps_one_row_of_each_group(spark):
    rows = [
        (4, APPLES, "en"), (2, APPLES, "en"), (2, APPLES, "en"), (2, BOATS, "en"), (1, BOATS, "en"),
        (None, CLOUDS, "en"), (None, CLOUDS, "en"), (None, APPLES, "en"),
    ]
    wanted = Counter([(2, APPLES, "en"), (1, BOATS, "en"), (None, CLOUDS, "en")])
    assert stage_rows(spark, corpus_pipeline.drop_exact_copies, rows) == wanted
    assert stage_rows(spark, corpus_pipeline.drop_near_copies, rows) == wanted
    longer = [(1, APPLES, "en"), (5, APPLES + "  ", "en")]
    assert stage_rows(spark, corpus_pipeline.drop_exact_copies, longer) == Counter(longer[1:])


def test_documents_without_any_label_stay(spark):
    rows = [(1, APPLES, None), (2, "日本語", None), (3, None, None), (4, " 12, 5%\n", None), (5, "...", "en")]
    assert stage_rows(spark, corpus_pipeline.identify_language, rows) == Counter(rows[:2])
    labelled = [*rows, (6, BOATS, "en")]
    wanted = Counter([(1, APPLES, "en"), (2, "日本語", "en"), (6, BOATS, "en")])
    assert stage_rows(spark, corpus_pipeline.identify_language, labelled) == wanted


def _tables(spark, folder, rows, labels):
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_mixing_takes_each_row_on_its_own_account(spark, tmp_path):
    # Made-up rows: one source far over its target and one below it, with shared and missing ids.
    rows = [(i % 7 or None, f"word{i} " * 10, "en", "ab"[i % 10 == 0], 1) for i in range(400)]
    folder = _tables(spark, str(tmp_path), rows, [(1, 1, 0), (2, 0, 0)])
    mixed = corpus_pipeline.mix_sources(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    taken = Counter(r.source for r in mixed.collect())
    wanted = plain.targets({"a": 3600, "b": 400})
    assert all(abs(10 * taken[s] - wanted[s]) <= 10 for s in "ab") and mixed.columns == ["doc_id", "text", "lang", "source", "n_chars"]


def test_whole_run(spark, tmp_path):
    boats = " ".join(f"boat{i}" for i in range(3_000))
    texts = {1: APPLES, 2: boats, 3: CLOUDS, 4: APPLES + " ", 5: boats.replace("boat7 ", "boat7, "), 6: "... 12", 7: None}
    rows = [(i, text, "en" if i < 3 else None, "a", 1) for i, text in texts.items()]
    pieces = corpus_pipeline.run(spark, _tables(spark, str(tmp_path / "some"), rows, [(1, 1, 0)])).collect()
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Of each group of copies one document is left: the longest of equal ones, the first of close ones.
    assert {p.doc_id for p in pieces} <= {2, 3, 4} and len({p.doc_id for p in pieces}) >= 2
    for p in pieces:
        ids = plain.token_ids(path, texts[p.doc_id], end=[2])
        assert p.doc_tokens == len(ids) and p.ids_crc32 == plain.checksum(ids[p.start : p.start + p.length])
    left = [name for name in os.listdir(checkpoint_root(spark).removeprefix("file:")) if name.startswith("numbered-rows")]
    assert not left
    assert corpus_pipeline.run(spark, _tables(spark, str(tmp_path / "none"), [], [])).isEmpty()
