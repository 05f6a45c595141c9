"""Trained operators: accuracy on held-out rows, and odd rows."""

import random
import time

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F

from quayside.llm import decontamination, language, queries, toxicity


def test_language_on_held_out_documents(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    found = queries.document_language(spark, f"{data_root}/sf0.01").join(documents, "doc_id").where("held_out and lang is not null")
    right, total = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert total > 100 and right >= 0.98 * total


def test_language_of_odd_texts(odd_documents, odd_texts, no_documents):
    model = language.train(odd_documents)
    found = {r.doc_id: r for r in language.identify(odd_documents, model).collect()}
    assert all((found[i].lang_pred == "und") == (not any(c.isalpha() for c in t or "")) for i, t in enumerate(odd_texts))
    assert {r.lang_pred for r in language.identify(odd_documents, language.train(no_documents)).collect()} == {"und"}
    assert language.identify(no_documents, model).count() == 0


def test_toxicity_on_held_out_documents(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").select("doc_id", "toxic")
    found = queries.document_toxicity(spark, f"{data_root}/sf0.1").join(labels, "doc_id").where("held_out")
    rows = found.groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()
    share = {r.toxic: r.share for r in rows}
    assert share[1] >= 0.85 and share[0] <= 0.08


def test_toxicity_of_odd_texts(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(7, 1), (3, 0)], "doc_id long, toxic int")
    model = toxicity.train(odd_documents, labels)
    scores = toxicity.score_toxicity(odd_documents, model)
    assert scores.count() == odd_documents.count() and scores.where("not score between 0 and 1").count() == 0
    unlabelled = toxicity.train(odd_documents, labels.where("toxic = 0"))
    assert toxicity.score_toxicity(odd_documents, unlabelled).where("score > 0.01").count() == 0
    assert toxicity.score_toxicity(no_documents, model).count() == 0


def test_benchmark_items_copied_and_reworded(spark, odd_texts):
    """Invented questions; one document copies an item, one rewords it, one is clean."""
    rng = random.Random(3)
    vocabulary = [f"{a}{b}" for a in "ka lo mi ru te so vu".split() for b in "ran del pos tik mun fa".split()]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(30) + ". " + text(6) + ".") for i in range(20)] + [(98, None), (99, "")]
    reworded = items[5][1].split()
    for k in range(0, 30, 5):
        reworded[k] = "other"
    texts = [text(200) + " " + items[3][1] + " " + text(100), text(150) + " " + " ".join(reworded), text(300), *odd_texts]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_items(documents, benchmark).collect()}
    assert found == {(0, 3), (1, 5)}
    assert decontamination.find_benchmark_items(documents, benchmark.where("item_id >= 98")).count() == 0
    assert decontamination.find_benchmark_items(documents.where("doc_id < 0"), benchmark).count() == 0


def test_latent_space_comes_from_all_documents(spark):
    """Other ids for the same 25,000 made-up texts change nothing, so no text was left out by its id."""
    texts = F.concat_ws(" ", *[F.concat(F.lit(f"w{n}x"), F.col("doc_id") % n) for n in (7, 11, 13, 17, 19, 23)])
    rows = spark.range(25_000).select(F.col("id").alias("doc_id")).withColumn("text", texts)
    item = " ".join(f"w{n}x{k}" for n in (7, 11, 13, 17, 19, 23) for k in range(7))
    spaces = []
    for shift in (0, 10**6):
        basis = decontamination.latent_items(rows.withColumn("doc_id", F.col("doc_id") + shift), decontamination.pieces_of(0, item)).basis
        spaces.append(basis @ basis.T)
    assert abs(spaces[0] - spaces[1]).max() < 1e-3 * abs(spaces[0]).max()


def made_up_benchmark(directions):
    """20,000 made-up texts in which every third word is a benchmark word, those words, and random directions over them."""
    rng = np.random.default_rng(4)
    words = np.array([f"w{k}" for k in range(3000)])
    texts = [" ".join(words[row]) for row in rng.integers(0, 3000, (20_000, 40))]
    terms = np.unique(decontamination._hashes(" ".join(words[:1000])))
    return pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"]), terms, rng.normal(size=(1000, directions)).astype(np.float32)


def test_product_of_steps_is_exact(monkeypatch):
    batch, terms, start = made_up_benchmark(5)
    batch = batch.slice(0, 200)
    steps = np.zeros((200 * 3, 1000))
    for row, text in enumerate(batch.column(1).to_pylist()):
        for place, word in enumerate(decontamination._hashes(text)):
            steps[row * 3 + place // decontamination.STEP] += terms == word
    for cells in (decontamination.CELLS, 3001):
        monkeypatch.setattr(decontamination, "CELLS", cells)
        part = next(decontamination._multiply([batch], terms, start)).column(0)[0].as_py()
        assert np.allclose(np.frombuffer(part, np.float32).reshape(start.shape), steps.T @ (steps @ start), atol=1e-3)


def test_more_benchmark_items_hardly_slow_the_product():
    """Each text is worked through once, however many directions there are: 40 times as many take less than 5 times as long."""
    seconds = []
    for directions in (8, 320):
        batch, terms, start = made_up_benchmark(directions)
        began = time.process_time()
        next(decontamination._multiply([batch], terms, start))
        seconds.append(time.process_time() - began)
    assert seconds[1] < 5 * seconds[0]
