"""The corpus pipeline, stage by stage, on documents that the test builds."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, row int"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts in two invented languages, with copies, repeated rows, personal data and odd rows."""
    draw = random.Random(3)
    words = {"aa": ["bano", "kiru", "tamo", "selu", "parito", "nolema"], "bb": ["schtrag", "wolpf", "krunz", "blecht", "zwirm"]}
    text = lambda lang, n: " ".join(draw.choice(words[lang]) + draw.choice(["", "", "s", "n"]) for _ in range(n))
    rows = [(i, text(lang, 40), lang, f"source {i % 3}") for i, lang in enumerate(["aa", "bb"] * 20)]
    rows += [(100, rows[0][1], "aa", "source 1"), (101, rows[1][1], None, None)]  # copies
    rows += [rows[5], rows[5]]  # repeated rows
    rows += [(102, f"{text('aa', 30)} ann@example.org {text('aa', 30)}", "aa", "source 1")]
    rows += [(103, None, "aa", "source 1"), (104, "", "bb", None), (105, "12 34 !?", None, "source 2"), (None, text("bb", 30), "bb", "source 2")]
    rows += [(106, text("bb", 9000), "bb", "source 0")]
    return spark.createDataFrame([(*r, len(r[1] or ""), 1) for r in rows], COLUMNS).cache()


def test_stages_keep_what_they_should(spark, docs):
    ids = lambda rows: sorted(r.doc_id for r in rows if r.doc_id is not None)
    known = pipeline.known_language(spark, docs, "").cache()
    assert set(ids(docs.collect())) - set(ids(known.collect())) == {103, 104, 105}
    single = pipeline.one_of_each_group(spark, known, "").cache()
    assert ids(single.collect()) == [*range(40), 102, 106]
    assert single.where("doc_id is null").count() == 1
    clean = pipeline.without_personal_data(spark, single, "").collect()
    before = {r.doc_id: r.text for r in single.collect()}
    assert {r.doc_id for r in clean if r.text != before[r.doc_id]} == {102}
    assert all(r.n_chars == len(r.text) for r in clean) and not any("ann@example" in r.text for r in clean)
    assert known.columns == single.columns == docs.columns


def test_texts_in_several_languages_or_without_labels_stay(spark):
    """Made-up words in three invented languages."""
    words = {"aa": "bano kiru tamo selu", "bb": "schtrag wolpf krunz blecht", "cc": "ýxeq ñuvaj qyxi vajñe"}
    rows = [(i, f"{text} " * 30, lang, "s", 1, 1) for i, (lang, text) in enumerate(words.items())]
    rows += [(3, " ".join(f"{text} " * 30 for text in words.values()), None, "s", 1, 1), (4, "12 34 !?", None, "s", 1, 1), (5, None, None, "s", 1, 1)]
    docs = spark.createDataFrame(rows, COLUMNS)
    kept = lambda rows: sorted(r.doc_id for r in pipeline.known_language(spark, rows, "").collect())
    assert kept(docs) == [0, 1, 2, 3]
    assert kept(docs.withColumn("lang", F.lit(None).cast("string"))) == [0, 1, 2, 3]


def test_rows_without_an_id_are_grouped_and_mixed_like_others(spark):
    """Made-up texts, a third of them without an id, and three copies of one that never has an id."""
    draw = random.Random(9)
    text = lambda: " ".join(f"w{draw.randrange(10_000)}" for _ in range(50))
    rows = [(i if i % 3 else None, text()) for i in range(30)]
    rows += [(None, "only here " * 20)] * 3 + [(None, rows[1][1])]
    docs = spark.createDataFrame([(i, t, "en", "one source", len(t), 1) for i, t in rows], COLUMNS)
    single = pipeline.one_of_each_group(spark, docs, "").cache()
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(((r.doc_id, r.text) for r in single.collect()), key=key) == sorted(rows[:31], key=key)
    mixed = pipeline.mixed_sources(spark, single, "").collect()
    assert sorted(r.text for r in mixed) == sorted(r[1] for r in rows[:31])


def test_sequences_hold_the_text_of_all_documents(spark, docs):
    rows = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    pieces = pipeline.packed_sequences(spark, rows, "").collect()
    words = lambda text: (text or "").split()
    sequences, texts = {}, {}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset, p.length)):
        assert len(sequences.setdefault(piece.sequence_id, [])) == piece.offset and piece.length == len(words(piece.text))
        sequences[piece.sequence_id] += words(piece.text)
        assert len(sequences[piece.sequence_id]) <= piece.sequence_length
    for piece in sorted(pieces, key=lambda p: p.start):
        texts[piece.doc_id] = texts.get(piece.doc_id, []) + words(piece.text)
    assert texts == {r.doc_id: words(r.text) for r in rows.collect()}


def test_mixing_leaves_columns_of_any_name_alone(spark, docs):
    named = docs.withColumnsRenamed({"row": "_row"}).withColumns({"_id": F.lit(1), "taken": F.lit(2), "size": F.lit(3), "cut": F.lit(4)})
    mixed = pipeline.mixed_sources(spark, named, "")
    assert mixed.columns == named.columns and mixed.select("_row", "_id", "taken", "size", "cut").distinct().collect() == [(1, 1, 2, 3, 4)]


def test_whole_run(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} <= {None, *range(40), 102, 106} and sum(r.length for r in packed) > 0
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert pipeline.run(spark, f"{tmp_path}/none").count() == 0
