"""The whole pipeline on small made-up documents with odd rows and extra columns."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, lang_pred string, epoch string, tokens string"
COLUMNS = [part.split()[0] for part in SCHEMA.split(", ")]


def write(spark, rows):
    folder = tempfile.mkdtemp(prefix="run-corpus-", dir="/tmp")
    spark.createDataFrame(rows, SCHEMA).repartition(2).write.parquet(f"{folder}/documents.parquet")
    return folder


def test_stages_keep_the_columns_and_their_values(spark):
    draw = random.Random(2)
    sounds = {"en": ["the", "ing", "th", "er", "wh"], "fr": ["eau", "é", "oi", "que", "è"]}
    prose = lambda lang: " ".join("".join(draw.choices(sounds[lang], k=draw.randint(1, 5))) for _ in range(80))
    texts = [(prose(lang), lang) for lang in ("en", "fr") * 60]
    texts += [texts[0], (texts[1][0] + " more", "fr"), (None, "en"), ("", None), ("12 34", None)]
    rows = [(i, text, lang, None if i == 7 else f"s{i % 3}", i, "own score", "own language", "own epoch", "own tokens") for i, (text, lang) in enumerate(texts)]
    docs, folder = spark.createDataFrame(rows, SCHEMA), write(spark, rows)
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == COLUMNS, name
        assert all(tuple(r) == rows[r.doc_id] for r in docs.collect()), name
        kept.append({r.doc_id for r in docs.collect()})
    assert not kept[0] & {122, 123, 124} and len(kept[0]) >= 118
    assert len(kept[1] & {0, 120}) == 1 and len(kept[2] & {1, 121}) == 1 and len(kept[2]) >= 116
    assert 0.8 * len(kept[2]) < len(kept[3]) < len(kept[2])
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} <= {i for i, text in enumerate(texts) if text[0]}


def test_no_documents(spark):
    assert corpus_pipeline.run(spark, write(spark, [])).isEmpty()
