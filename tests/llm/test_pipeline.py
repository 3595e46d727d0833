"""Every stage of the corpus pipeline on rows with repeated and missing ids, odd columns and no language labels."""

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, new_text string, row int, place int"


def prose(seed, n=60):
    return " ".join(f"word{(seed * 7919 + i * i * 31 + i * seed) % 997}" for i in range(n))


@pytest.fixture
def tables(spark, tmp_path):
    passage = "this sentence of more than fifty bytes stands in several documents of this test."
    # made-up texts, a fifth of them marked as toxic by a made-up word
    docs = [(i, prose(i) + (" vile vile" if i % 5 == 0 else ""), *[None] * 6) for i in range(1, 120)]
    docs += [(200, prose(200), *[None] * 6)] * 2 + [(201, prose(200) + " x", *[None] * 6), (202, prose(202) + passage, *[None] * 6),
             (203, passage + prose(203), *[None] * 6), (None, prose(200), *[None] * 6), (None, None, *[None] * 6), (204, "", *[None] * 6),
             (205, prose(205) + " " + prose(999, 40) + " " + prose(206), *[None] * 6)]
    spark.createDataFrame(docs, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(1, 120)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, prose(999, 40))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path), spark.read.parquet(f"{tmp_path}/documents.parquet")


def ids(df):
    return sorted((r.doc_id or 0 for r in df.collect()))


def test_stages(spark, tables):
    folder, docs = tables
    clean = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert clean.columns == docs.columns
    assert not {i for i in ids(clean) if 0 < i < 120 and i % 5 == 0}
    assert len(set(ids(clean)) & set(range(1, 120))) == 96
    late = docs.filter("doc_id is null or doc_id >= 200")
    single = corpus_pipeline.drop_near_duplicates(spark, late, folder)
    assert single.columns == docs.columns and ids(single) == [0, 0, 200, 202, 203, 204, 205]
    cut = corpus_pipeline.cut_repeats(spark, single, folder)
    assert cut.columns == docs.columns and ids(cut) == ids(single)
    assert {r.doc_id: r.text for r in cut.collect()}[203] == prose(203)
    assert ids(corpus_pipeline.drop_contaminated(spark, cut, folder)) == [0, 0, 200, 202, 203, 204]


def test_whole_run(spark, tables):
    folder, _ = tables
    packed = corpus_pipeline.run(spark, folder)
    assert packed.filter("doc_id = 200").count() == 1 and packed.filter("doc_id is null").count() == 2
