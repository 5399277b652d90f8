"""The corpus pipeline stage by stage, on odd rows built here."""

import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
FILLER = ["sun", "tree", "house", "walk", "river", "stone", "cloud", "bridge"]


def documents() -> list[tuple]:
    """Made-up documents: half of the labelled ones are insults; some rows are null, empty, repeated or copies."""
    rng, rows = random.Random(1), []
    for i in range(400):
        words = " ".join(rng.choice(FILLER) + rng.choice("abcdefgh") for _ in range(40))
        rows.append((i, f"{words} {'you blockhead' if i % 2 else 'my friend'} {i}"))
    long = " ".join(f"long{i % 701}x{i % 89}" for i in range(5_000))
    rows += [(500, None), (501, ""), (502, long), (503, long.replace(" ", "  ")), (504, long + " end"),
             (505, "Write to jo@mail.example.com about the river."), (None, "no id but a text of its own"), (500, None)]
    return [(i, text, None, "web", 1) for i, text in rows]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(documents(), COLUMNS)
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.where("doc_id < 400").select("doc_id", F.lit(1).alias("quality"), (F.col("doc_id") % 2).cast("int").alias("toxic")
                                      ).write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_toxic_documents_go_and_others_stay(spark, docs, folder):
    kept = pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(r[0]) for r in documents() if (r[0] or 500) >= 400 or not r[0] % 2)


def test_one_of_equal_texts_stays(spark, docs, folder):
    kept = pipeline.drop_exact_duplicates(spark, docs, folder)
    texts = [re.sub(r"\s", "", r.text or "") for r in kept.collect()]
    assert kept.columns == docs.columns and len(set(texts)) == len(texts)
    assert set(texts) == {re.sub(r"\s", "", r[1] or "") for r in documents()}


def test_one_of_nearly_equal_texts_stays(spark, docs, folder):
    kept = pipeline.drop_near_duplicates(spark, docs, folder)
    assert kept.columns == docs.columns
    assert len({502, 503, 504} & {r.doc_id for r in kept.collect()}) == 1
    assert kept.where("doc_id = 505 or text like 'no id%'").count() == 2


def test_personal_data_is_masked(spark, docs, folder):
    few = docs.where("doc_id is null or doc_id >= 500")
    masked = pipeline.mask_personal_data(spark, few, folder)
    rows = {(r.doc_id, r.text, r.n_chars) for r in masked.collect()}
    assert masked.columns == docs.columns and masked.count() == few.count()
    assert (505, "Write to [EMAIL] about the river.", 33) in rows and (500, None, None) in rows and (501, "", 0) in rows


def test_the_whole_pipeline_and_an_empty_table(spark, docs, folder, tmp_path):
    packed = pipeline.run(spark, folder).cache()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").isEmpty()
    assert packed.where("doc_id < 400 and doc_id % 2 = 1").isEmpty() and packed.where("doc_id = 505").count() == 1
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    assert pipeline.run(spark, str(tmp_path)).isEmpty()
