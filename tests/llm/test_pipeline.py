"""The corpus pipeline's stages on small rows made up here."""

import corpus_pipeline


def test_stages_keep_the_columns_and_take_effect(spark, odd_dir):
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select(columns)
    more = spark.createDataFrame([(10**9, "12 34", None, None, 5), (None, None, None, None, None)], docs.schema)
    docs = docs.unionByName(more)
    left = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, odd_dir).persist()
        assert docs.columns == columns
        left.append(docs.count())
    assert left == sorted(left, reverse=True) and left[1] < left[0] and left[2] < left[1]
    mixed = corpus_pipeline.mix_to_weights(spark, docs, odd_dir)
    assert mixed.columns == columns
    last = corpus_pipeline.assign_shards(spark, mixed, odd_dir)
    assert last.columns == [*columns, "shard"] and last.where("shard not between 0 and 15").count() == 0


CLASHING = "doc_id long, text string, lang string, source string, target int, epochs int, source_size int, mix_source int, _mix int, _copy int, _language int, found int, size int"


def test_stages_accept_clashing_names_and_empty_tables(spark, odd_dir):
    # Made-up texts: enough of two languages to learn them.
    texts = [("the cat sat on the mat and the dog ran off", "en"), ("der Hund lief weg und die Katze blieb da", "de")] * 6
    rows = [(i, f"{t} {t} {i}", lang, "s", *[7] * 9) for i, (t, lang) in enumerate(texts)]
    rows += [(None, None, None, None, *[None] * 9), (99, "", "en", "s", *[7] * 9)]
    for table in (spark.createDataFrame(rows, CLASHING), spark.createDataFrame([], CLASHING)):
        for _, stage in corpus_pipeline.STAGES:
            found = stage(spark, table, odd_dir)
            assert [c for c in found.columns if c != "shard"] == table.columns
            assert found.where("target <> 7 or _mix <> 7 or found <> 7").count() == 0


def test_gibberish_is_no_language(spark, odd_dir):
    import random

    rng = random.Random(2)
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text", "lang").where("text rlike '[a-z]'")
    noise = [(-k - 1, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=200)), None) for k in range(20)]
    left = corpus_pipeline.keep_known_languages(spark, docs.unionByName(spark.createDataFrame(noise, docs.schema)), odd_dir)
    assert left.where("doc_id < 0").count() == 0 and left.count() == docs.count()


def test_the_whole_pipeline(spark, odd_dir):
    found = corpus_pipeline.run(spark, odd_dir)
    assert found.columns[-1] == "shard" and 0 < found.select("doc_id").distinct().count() < 1000
