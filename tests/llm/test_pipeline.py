"""Stages of the corpus pipeline on made-up documents."""

import random

import corpus_pipeline


def test_documents_without_id_pass_the_same_rules(spark, tmp_path):
    rng = random.Random(4)
    text = lambda n: " ".join(f"word{rng.randrange(5000)}" for _ in range(n))
    item, passage, copied = text(30), text(40), text(80)
    good = [text(60) for _ in range(3)]
    texts = [
        (1, f"{text(50)}\n{passage}"), (2, copied), (None, good[0]), (None, good[1]), (None, good[1]), (None, "too short"),
        (None, f"{good[2]}\n{passage}"), (None, copied + " end"), (None, f"{text(40)} {item} {text(40)}"),
    ]
    docs = spark.createDataFrame([(i, t, "host", len(t)) for i, t in texts], "doc_id long, text string, source string, n_chars long")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "stage")
    found = [(r.doc_id, r.text) for r in docs.collect()]
    assert sorted(t for i, t in found if i is None) == sorted(good)
    assert sorted(f for f in found if f[0]) == texts[:2]
