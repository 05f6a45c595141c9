"""Ready-made runs of the text operators over the tables of a folder.

Each function takes the session and the folder, applies one operator to the
whole table it is meant for, and returns the result as a DataFrame.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import alignment, decontamination, html_text, language, line_dedup, merkle, ngram_join, pseudonyms, quality, repeated_substrings, secret_scan, sentencepiece_bpe, toxicity
from quayside.llm.tables import one_in_four, ship_package

TOKENIZER_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"


def read(spark: SparkSession, source: str, table: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{source}/{table}.parquet")


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    """A tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.quality_verdicts(read(spark, source, "documents"))


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the documents is held out from learning."""
    documents = read(spark, source, "documents")
    model = toxicity.train(documents.where(~one_in_four()), read(spark, source, "labels").where(~one_in_four()))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", one_in_four().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def document_language(spark: SparkSession, source: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from learning."""
    documents = read(spark, source, "documents")
    model = language.train(documents.where(~one_in_four()))
    return language.identify(documents, model).select("doc_id", one_in_four().alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, source: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    return sentencepiece_bpe.token_digests(read(spark, source, "documents"), tokenizer_path())


def document_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Shingle count and component of near duplicates of every document."""
    return ngram_join.similar_documents(read(spark, source, "documents"))


def document_line_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Every document without the line blocks that an earlier document has."""
    return line_dedup.remove_repeated_lines(read(spark, source, "documents"))


def document_pseudonyms(spark: SparkSession, source: str) -> DataFrame:
    """Every document with format-preserving pseudonyms for personal numbers and dates."""
    return pseudonyms.pseudonymise(read(spark, source, "documents"), os.environ.get("PSEUDONYM_KEY", "rotate this key"))


def page_text(spark: SparkSession, source: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(read(spark, source, "pages"))


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Benchmark items found in the documents, copied or reworded."""
    return decontamination.find_benchmark_items(read(spark, source, "documents"), read(spark, source, "benchmark"))


def document_repeated_substrings(spark: SparkSession, source: str) -> DataFrame:
    """What remains of every document without 100-byte strings that occur earlier."""
    cleaned = repeated_substrings.remove_repeated_substrings(read(spark, source, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_manifest(spark: SparkSession, source: str) -> DataFrame:
    """Merkle proofs of all documents, checked against a copy in which some texts lost their capitals.

    The copy is made here: every document whose id's crc32 is divisible by 5 has
    A-Z in lower case.  ``verified`` tells which documents still match the manifest.
    """
    capitals, small = string.ascii_uppercase, string.ascii_lowercase
    others = ["doc_id", "source", "lang", "n_chars"]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    rows = read(spark, source, "documents").select("doc_id", "source", "text", *others[2:], merkle.row_digest(*others, "text").alias("leaf"))
    copy = F.when(changed, merkle.row_digest(*others, F.translate("text", capitals, small))).otherwise(F.col("leaf"))
    manifest = merkle.build_manifest(rows.withColumn("copy", copy), "doc_id", "source", "leaf", "copy")
    return merkle.prove(manifest).select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.sha2("siblings", 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def document_alignment(spark: SparkSession, source: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer line up in every document."""
    aligned = alignment.align_tokenizers(read(spark, source, "documents"), tokenizer_path(BYTE_TOKENIZER_FILE), tokenizer_path())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def document_secrets(spark: SparkSession, source: str) -> DataFrame:
    """Secrets of every document: counts of the sure patterns' findings, and all spans as text."""
    found = secret_scan.find_secrets(read(spark, source, "documents"))

    def count(kind):
        return F.size(F.filter("findings", lambda f: f.kind == kind)).cast("long").alias(f"n_{kind}")

    def spans(findings):
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f.kind, f.start.cast("string"), f.end.cast("string"))), ",")

    sure = F.filter("findings", lambda f: f.kind != secret_scan.LEARNED)
    return found.select(
        "doc_id", *[count(kind) for kind in secret_scan.PATTERNS], F.sha2(spans(sure), 256).alias("base_sha256"), spans("findings").alias("spans")
    )
