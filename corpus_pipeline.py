"""From raw documents to token ids, in five stages.

Every stage reads what the one before it wrote, works on all of it, and its
decisions take effect: rejected documents go, repeated text is cut out, one
document of each family of near copies stays, and documents that contain a
benchmark item go.  The last stage gives token ids.

Documents without an id pass through the same rules.  They count as later than
all others, and of equal rows without an id one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import queries
from quayside.llm.decontamination import find_benchmark_items
from quayside.llm.line_dedup import remove_repeated_lines
from quayside.llm.ngram_join import similar_documents
from quayside.llm.quality import quality_verdicts
from quayside.llm.sentencepiece_bpe import encode_and_decode
from quayside.llm.tables import ship_package, stored


KEY = "document_key"


def with_key(docs: DataFrame) -> DataFrame:
    """Add a key that is never null: the id, or else a hash of the row from 2**62 on."""
    row = F.xxhash64(*docs.columns).bitwiseAND(F.lit(2**62 - 1)) + F.lit(2**62)
    return docs.withColumn(KEY, F.coalesce("doc_id", row))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and those of their host."""
    ship_package(spark)
    keyed = with_key(docs)
    kept = quality_verdicts(keyed, KEY).where("kept").select(F.col("doc_id").alias(KEY))
    return keyed.join(kept, KEY, "left_semi").select(docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one has; those with nothing left go."""
    ship_package(spark)
    keyed = with_key(docs)
    keyed = keyed.where("doc_id is not null").union(keyed.where("doc_id is null").dropDuplicates([KEY]))
    left = remove_repeated_lines(keyed, KEY).where(r"n_removed = 0 or text rlike '[^\\s]'")
    rest = keyed.drop("text", "n_chars").join(left.select(F.col("doc_id").alias(KEY), "text"), KEY)
    return rest.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each component of similar documents."""
    ship_package(spark)
    keyed = with_key(docs)
    first = similar_documents(keyed, KEY).where("component_id = doc_id").select(F.col("doc_id").alias(KEY))
    return keyed.join(first, KEY, "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    keyed = with_key(docs)
    leaks = find_benchmark_items(keyed, queries.read(spark, sf_dir, "benchmark"), KEY).select(F.col("doc_id").alias(KEY)).distinct()
    return keyed.join(leaks, KEY, "left_anti").select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids (little-endian 32-bit) of every document, and the length of the text decoded from them."""
    ship_package(spark)
    return encode_and_decode(docs, queries.tokenizer_path()).select(
        "doc_id", "ids", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.length("decoded").cast("long").alias("n_decoded")
    )


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", cut_repeated_lines),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written and read again."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
