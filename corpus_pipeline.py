"""Turn the documents table into tokenised training text.

Five stages, each a function of (session, documents, data folder). A stage's result is written as
Parquet and read again as the next one's documents, so a lost executor repeats one stage at most. All
stages but the last return the columns of ``documents``.

1. quality: documents that the quality classifier rejects go.
2. near duplicates: of each group of nearly equal texts the document with the smallest id stays.
3. secrets: keys, passwords and tokens in the texts are replaced by a mark.
4. mix: documents are sampled towards the shares of the training mix.
5. tokens: texts are encoded, and the ids checked by decoding them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import byte_bpe, quality_classifier, queries, secret_scan, shingle_join, source_mixing
from basketlens.session import new_run_id, work_path
from basketlens.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the classifier accepts. Documents without an id can't be told apart and stay."""
    scored = quality_classifier.score(docs, read_table(spark, root, "labels"), learn_from=~queries.held_out())
    rejected = scored.groupBy("doc_id").agg(F.max("predicted").alias("best")).filter("best = 0")
    return docs.join(rejected, "doc_id", "left_anti").select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group linked by five-word shingles at a similarity of 0.8 or more.

    The document with the group's smallest id stays, each of its texts once; rows without an id stay.
    """
    groups = shingle_join.link_components(docs, size=5, percent=80)
    gone = groups.filter("component_id < doc_id").select("doc_id").distinct()
    named = docs.filter("doc_id is not null").join(gone, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])
    return named.unionByName(docs.filter("doc_id is null")).select(*COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with a mark in place of every secret; ``n_chars`` follows the new text."""
    found = secret_scan.find(docs, secret_scan.fit(docs), clean_col="masked")
    changed = F.size("secrets") > 0
    return found.select("doc_id", F.col("masked").alias("text"), "lang", "source",
                        F.when(changed, F.length("masked").cast("bigint")).otherwise(F.col("n_chars")).alias("n_chars"))


def sample_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents drawn for the training mix, each once at most. Documents without words have their form's chance."""
    words = queries.word_count()
    mixed = source_mixing.mix(docs.withColumn("topic", queries.text_form(words)), queries.MIX, words, queries.MIX_KEEP)
    return mixed.filter("sampled").select(*COLUMNS)


def tokenise(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document. ``exact`` tells that the ids decode to the very text."""
    back = byte_bpe.encode(docs, queries.multilingual_ranks(), decoded_col="decoded")
    exact = F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return back.select("doc_id", "lang", "source", "tokens", F.size("tokens").alias("n_tokens"), exact.alias("exact"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mix", sample_mix),
    ("tokens", tokenise),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The stages applied to the documents table, each written under the work folder of this run."""
    docs, base = read_table(spark, root, "documents"), work_path(spark, "corpus", new_run_id())
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{base}/{place}")
        docs = spark.read.parquet(f"{base}/{place}")
    return docs
