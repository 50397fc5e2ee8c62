"""The corpus operators applied to the tables of a data folder, with the settings used in production.

Every function takes a session and the folder, works on whole tables and whole texts, and returns the
full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import (byte_bpe, near_vectors, page_text, periodic_runs, personal_data, personal_examples,
                            phrase_graph, quality_classifier, repeated_passages, rule_ledger, secret_scan,
                            shingle_join, source_mixing, web_archive)
from basketlens.session import new_run_id, work_path
from basketlens.sources.tables import read_table

# Token shares of the training mix, in proportion. Source src0 has a fifth of it, whatever it holds of the corpus.
# Texts of an unknown or further language have a small share, which falls to the others where there are none.
MIX = {
    "source": {"src0": 0.2, source_mixing.OTHER: 0.8},
    "lang": {"en": 0.6, "de": 0.14, "fr": 0.14, "es": 0.12, source_mixing.OTHER: 0.01},
    "topic": {"note": 0.05, "article": 0.5, "long read": 0.45},
}
MIX_KEEP = 0.7
# Scarce documents are repeated up to so often; further passes over the same text teach a model little.
MIX_COPIES = 4
# The pages table holds one crawl and no times of its own.
CRAWLED_AT = "2024-01-01T00:00:00Z"


def multilingual_ranks() -> str:
    """The rank file of the multilingual byte-level vocabulary, in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def held_out(id_col: str = "doc_id") -> Column:
    """Documents whose labels are never learned from: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def word_count(text: str = "text") -> Column:
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), "[ \\t\\n\\x0B\\f\\r]+"), ""))


def text_form(words: Column) -> Column:
    """The topic of a document here is its form, as the tables name no subject."""
    return F.when(words < 50, "note").when(words < 1000, "article").otherwise("long read")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and verdict of every document, learned from labels outside the held-out third."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    scored = quality_classifier.score(docs, labels, learn_from=~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Sampling probability, draw and copies of every document for the training mix, and what its targets lack."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "lang", word_count().alias("n_words"))
    docs = docs.withColumn("topic", text_form(F.col("n_words")))
    return source_mixing.mix(docs, MIX, F.col("n_words"), MIX_KEEP, most_copies=MIX_COPIES)


def _joined(spans: Column) -> Column:
    one = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return F.array_join(one, ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of the pattern matches, and all spans."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = secret_scan.find(docs, secret_scan.fit(docs))
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    base = F.filter("secrets", lambda s: s["kind"] != "tagged")
    return found.select("doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"), of("hex").alias("n_hex"),
                        F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("secrets")).alias("spans"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes they decode to."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    back = byte_bpe.encode(docs, multilingual_ranks(), decoded_col="decoded")
    return back.select("doc_id", F.size("tokens").cast("bigint").alias("n_tokens"),
                       F.sha2(byte_bpe.joined_ids(F.col("tokens")), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents joined by equal or nearly equal sets of three-word shingles (Jaccard 0.9 or more)."""
    return shingle_join.link_components(read_table(spark, root, "documents"), size=3, percent=90)


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measurements, failed rules and verdict of the web text policy for every document."""
    rows = rule_ledger.ledger(read_table(spark, root, "documents").select("doc_id", "text"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "failed",
                       (~rule_ledger.passes(rule_ledger.BASE)).alias("base_failed"),
                       rule_ledger.passes(rule_ledger.WEB_TEXT).alias("kept"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings linked by a cosine of 0.9 or more, and the one kept of each component."""
    return near_vectors.link_vectors(read_table(spark, root, "embeddings"), 0.9)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to web archives, read back, and listed in the order of the merged index."""
    path = work_path(spark, "archives", new_run_id())
    web_archive.write_archive(read_table(spark, root, "pages"), path, F.lit(CRAWLED_AT))
    records = web_archive.read_archive(spark, path)
    checked = F.coalesce(F.sha1("payload"), F.col("payload_digest"))
    index = web_archive.merge_index(records.withColumn("payload_digest", checked))
    page = lambda c: F.regexp_extract(c, "<urn:page:(-?[0-9]+)>", 1).try_cast("bigint")
    return index.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        page("refers_to").alias("refers_to"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    texts = page_text.extract(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def repeated_passages_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has too, at a similarity of 0.8 or more."""
    return repeated_passages.find_passages(read_table(spark, root, "documents"), words=50, percent=80)


def repetition_of_documents(docs: DataFrame) -> DataFrame:
    """Runs of words that repeat with a period in every document: their number, the one of most turns, and digests.

    ``runs_sha256`` is the digest of all runs, a line each; ``collapsed_sha256`` that of the text with each
    run's first period only.
    """
    found = periodic_runs.collapse(docs.select("doc_id", "text"), collapsed_col="text")
    # The quotients of whole numbers below 2**26 are distinct doubles, so their order is exact.
    most = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("turns"), r["start"], r["period"], r["length"])))
    line = lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"])
    return found.select("doc_id", "text", "runs", most.alias("most")).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"))


def frequent_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of two to five words of each language, of those that occur 100 times or more."""
    return phrase_graph.collocations(read_table(spark, root, "documents"), least=100, top=2000)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by pattern, a digest of the pattern matches, and all spans."""
    tagger = personal_data.fit(personal_examples.labelled_table(spark))
    found = personal_data.find(read_table(spark, root, "documents").select("doc_id", "text"), tagger, clean_col="text")
    of = lambda kind: F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("personal", lambda s: s["kind"].isin(*personal_data.PATTERNS))
    return found.select("doc_id", *map(of, personal_data.PATTERNS), F.sha2(_joined(base), 256).alias("base_sha256"),
                        _joined(F.col("personal")).alias("spans"))
