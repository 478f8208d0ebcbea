"""Each stage of the corpus pipeline on a few documents made up for the tests."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, removed_lines string"


def prose(rng, words):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def tables(spark, scratch):
    rng = random.Random(4)
    texts = [prose(rng, 60) for _ in range(300)] + [prose(rng, 60).upper().replace(" ", "!! ") for _ in range(60)]
    texts += [texts[0], f"{texts[1]}\n{texts[2]}", None, ""]
    item = prose(rng, 20)
    texts.append(f"{prose(rng, 30)} {item} {prose(rng, 30)}")
    docs = [(i, t, "en", f"s{i % 3}", len(t or ""), "given", "given") for i, t in enumerate(texts)]
    folder = f"{scratch}/corpus"
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 300)) for i in range(360)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def stage(spark, tables, name):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = dict(corpus_pipeline.STAGES)[name](spark, docs, tables)
    assert name == "mixing sources" or kept.schema.names == docs.schema.names
    return {r.doc_id: r for r in kept.collect()}


def test_bad_texts_go_and_good_ones_stay(spark, tables):
    kept = stage(spark, tables, "quality classifier")
    assert len(kept.keys() & set(range(300))) >= 295 and len(kept.keys() & set(range(300, 360))) <= 3


def test_repeated_lines_go_and_given_columns_stay(spark, tables):
    kept = stage(spark, tables, "line dedup")
    assert set(range(365)) - kept.keys() == {360, 361}
    assert {r.removed_lines for r in kept.values()} == {"given"}


def test_one_copy_stays(spark, tables):
    assert set(range(365)) - stage(spark, tables, "SimHash near-dedup").keys() == {360, 363}


def test_benchmark_passages_go(spark, tables):
    assert set(range(365)) - stage(spark, tables, "benchmark decontamination").keys() == {364}


def test_the_mix_names_its_copies(spark, tables):
    kept = stage(spark, tables, "mixing sources")
    assert kept and all(r.copies > 0 and r.size == len(r.text.split()) and r.taken <= 2 * r.size for r in kept.values())


def test_all_stages_in_turn(spark, tables):
    kept = {r.doc_id for r in corpus_pipeline.run(spark, tables).collect()}
    assert 250 < len(kept) and not kept & {360, 361, 364}
