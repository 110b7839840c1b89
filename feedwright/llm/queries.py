"""The corpus operators applied to whole tables of a folder, with production parameters.

Every function takes the session and the folder that holds ``documents.parquet``,
``pages.parquet`` and ``labels.parquet``, and returns one row per document, page or piece.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm import (exact_dedup, hard_negatives, host_reputation, language_id, lexical_search, license_scan, mixing, near_dedup, packing,
                            quality_rank, quality_rules, suffix_dedup, warc)
from feedwright.llm.license_templates import LICENSES
from feedwright.operators.checkpoints import ensure_checkpoint_dir

URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
# Short notices that are counted wherever they stand.
LICENSE_NOTICES = (("mit", "under the mit license"), ("apache-2", "apache license version 2"), ("cc-by-nc", "cc by nc"))
# Target weights by domain, then language within it; sources of a language share alike.
MIX_LEVELS = ("domain", "lang", "source")
MIX_WEIGHTS = {("web",): 0.6, ("curated",): 0.4, ("web", "en"): 0.55, ("web", "fr"): 0.15, ("web", "de"): 0.15, ("web", "es"): 0.15,
               ("curated", "en"): 0.7, ("curated", "fr"): 0.1, ("curated", "de"): 0.1, ("curated", "es"): 0.1}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def id_remainder(divisor: int, key: str = "doc_id") -> Column:
    """A stable split of the documents: the CRC-32 of the id as text, modulo ``divisor``."""
    return F.crc32(F.col(key).cast("string")) % divisor


def with_domain(docs: DataFrame) -> DataFrame:
    """Sources numbered under ten are crawled, the others curated."""
    return docs.withColumn("domain", F.when(F.length("source") <= 4, "web").otherwise("curated"))


def tokenizer_json(folder: str | None = None) -> str:
    """Content of the byte-level tokenizer file in ``folder`` (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's bytes left after removing 50-byte strings that a smaller document holds."""
    return suffix_dedup.remove_repeated_passages(table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents chosen for a training mix of half the corpus' tokens, with repeats by epoch."""
    return mixing.mix_sources(with_domain(table(spark, folder, "documents")), MIX_LEVELS, MIX_WEIGHTS, share=0.5)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut and packed into sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_json())


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives in the shared folder, read them back and list the records."""
    ensure_checkpoint_dir(spark)
    pages = table(spark, folder, "pages")
    archives = f"{spark.sparkContext.getCheckpointDir()}/archives-{uuid.uuid4().hex}"
    warc.write_archives(warc.page_records(pages), archives, warc.train_dictionary(pages, "html", "page_id"))
    number = lambda c: F.regexp_extract(c, "^urn:page:(-?[0-9]+)$", 1).cast("long")
    return warc.read_archives(spark, archives).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"), "error")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose two-word shingles overlap by 80 percent."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"), width=2, percent=80)


def ranked_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from three quarters of the labelled ones."""
    docs, held_out = table(spark, folder, "documents"), id_remainder(4) == 2
    model = quality_rank.fit_quality_model(docs, table(spark, folder, "labels"), ~held_out)
    return (quality_rank.score_quality(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= quality_rank.CUT).cast("int").alias("predicted")))


def page_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """``host`` and ``bad`` for the pages whose article is a labelled document's text."""
    plain = lambda c: F.translate(c, exact_dedup.BLANKS, "")
    labelled = table(spark, folder, "labels").filter("quality is not null").select("doc_id", "quality")
    known = (table(spark, folder, "documents").select("doc_id", F.sha2(plain("text"), 256).alias("digest")).join(labelled, "doc_id")
             .groupBy("digest").agg((1 - F.min("quality")).alias("bad")))
    article = F.regexp_replace(F.regexp_extract("html", r"(?s)<article>(.*)</article>", 1), r"(?s)<h1>.*?</h1>|<[^>]*>", "")
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#x27;", "'"), ("&#39;", "'"), ("&nbsp;", ""), ("&amp;", "&")):
        article = F.replace(article, F.lit(entity), F.lit(char))
    pages = table(spark, folder, "pages").select(host_reputation.url_host(F.col("url")).alias("host"), F.sha2(plain(article), 256).alias("digest"))
    return pages.join(known, "digest").select("host", "bad")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by rules, else by its host's reputation."""
    return host_reputation.judge_urls(table(spark, folder, "pages"), page_outcomes(spark, folder), URL_RULES)


def judged_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document, and whether rules and the comparison with its peers keep it."""
    return quality_rules.judge_quality(table(spark, folder, "documents"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all documents, one half taken as the archived snapshot."""
    return exact_dedup.duplicate_groups(table(spark, folder, "documents"), F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from two thirds of them."""
    docs, held_out = table(spark, folder, "documents"), id_remainder(3) == 1
    model = language_id.fit_language_model(docs, ~held_out)
    return (language_id.identify_language(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that every document names or quotes, and where its short notices stand.

    ``score`` grows with the longest wording found: half for two words, near 1 for a whole license text.
    """
    found = license_scan.scan_licenses(table(spark, folder, "documents"), [*LICENSE_NOTICES, *LICENSES])
    notices = F.filter("matches", lambda m: m["wording"] < len(LICENSE_NOTICES))
    places = F.transform(notices, lambda m: m["first"])
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    longest = F.coalesce(F.array_max(F.transform("matches", lambda m: m["last"] - m["first"] + 1)), F.lit(0))
    return found.select("doc_id", "n_words", F.size(notices).cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
                        F.array_max(places).alias("last_word"), labels(notices).alias("base_labels"), labels(F.col("matches")).alias("labels"),
                        (longest / (longest + 2)).alias("score"))


def mined_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector; the labels of every seventh are shifted by one."""
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), shifted.alias("label"), F.col("embedding").alias("vector"))
    return hard_negatives.mine_hard_negatives(vectors, vectors.filter("id % 100 = 0"))


def searched_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that answer each benchmark item best."""
    docs = table(spark, folder, "documents")
    return lexical_search.search(docs, lexical_search.index_documents(docs), table(spark, folder, "benchmark"))
