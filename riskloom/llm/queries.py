"""Queries that run each corpus operator with its production parameters on the full tables of a data directory."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    countDistinct,
    length,
    sha2,
    size,
    transform,
)

from riskloom.llm import credentials, warc
from riskloom.llm.decontamination import Decontaminator
from riskloom.llm.language_model import train_and_score
from riskloom.llm.line_dedup import FuzzyLineDeduplicator
from riskloom.llm.line_quality import LineQualityCRF
from riskloom.llm.mixing import Mixture, mix_sources
from riskloom.llm.near_dedup import NearDuplicateDetector
from riskloom.llm.quality_rules import QualityRules
from riskloom.llm.suffix_dedup import remove_duplicate_substrings
from riskloom.llm.tables import Corpus, in_fold
from riskloom.sources.workspace import new_temp_path

# Limit the web crawl to 25% of the tokens, and upsample lower-resource languages with a second epoch.
TRAINING_MIX = Mixture(
    weights={
        ("web",): 25,
        ("reference",): 30,
        ("other",): 45,
        ("*", "en"): 40,
        ("*", "de"): 20,
        ("*", "fr"): 20,
        ("*", "es"): 20,
    },
    domains={"src0": "web"}
    | dict.fromkeys(("src1", "src2", "src3", "src4", "src5", "src6"), "reference"),
    max_epochs=2,
    seed=17,
)
# Placeholder: WARC records require a capture timestamp, but the pages have none.
UNKNOWN_CAPTURE_TIME = "1970-01-01T00:00:00Z"


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the documents and epochs in the training mix, using the corpus word count as the token budget."""
    return mix_sources(Corpus(spark, sf_dir).documents, TRAINING_MIX)


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secrets as kind:start:end, with counts and a digest of high-confidence full matches."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    patterns = [
        *(replace(pattern, whole=True) for pattern in credentials.STRONG_PATTERNS),
        *credentials.WEAK_PATTERNS,
    ]
    return credentials.find_secrets(Corpus(spark, sf_dir).documents, patterns).select(
        "doc_id",
        *(count_spans(pattern.kind) for pattern in credentials.STRONG_PATTERNS),
        sha2(format_spans(F.filter("spans", lambda span: span.strong)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
        size(F.filter("spans", lambda span: span.linked))
        .cast("long")
        .alias("n_linked"),
    )


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings; return each document's removal counts and a digest of the rest."""
    return remove_duplicate_substrings(
        Corpus(spark, sf_dir).documents, min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using a Jaccard threshold of 0.85 on five-word shingles."""
    return NearDuplicateDetector(percent=85).components(Corpus(spark, sf_dir).documents)


def fuzzy_line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines from each document."""
    deduplicated = FuzzyLineDeduplicator().rewrite(Corpus(spark, sf_dir).documents)
    return deduplicated.select(
        "doc_id", "n_lines", size("removed").cast("long").alias("n_removed"), "text"
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to a WARC archive and read each record back through the index."""
    archive_dir = new_temp_path(spark, "archive")
    index = warc.write_archive(
        Corpus(spark, sf_dir).pages, archive_dir, UNKNOWN_CAPTURE_TIME
    )
    records = warc.read_records(index, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed rules and the boosted-tree classifier."""
    corpus = Corpus(spark, sf_dir)
    return QualityRules.fit(corpus.documents, corpus.labels).judge(corpus.documents)


def benchmark_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, count of leaked benchmark items and maximum overlap with an item."""
    corpus = Corpus(spark, sf_dir)
    leaks = Decontaminator().leaks(corpus.documents, corpus.benchmark)
    leak_stats = leaks.groupBy("doc_id").agg(
        countDistinct("item_id").alias("items"), F.max("common_share").alias("share")
    )
    return corpus.documents.join(leak_stats, "doc_id", "left").selectExpr(
        "doc_id",
        "share IS NOT NULL AS contaminated",
        "nvl(items, 0) AS n_items",
        "nvl(share, 0) AS common_share",
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and hidden Markov models, holding out one fold of 7."""
    _, scores = train_and_score(
        Corpus(spark, sf_dir).documents, training=~in_fold(7, 2)
    )
    return scores.selectExpr(
        "doc_id",
        "NOT training AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def line_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality from its line labels, holding out one fold of 5 from training."""
    corpus = Corpus(spark, sf_dir)
    held_out = in_fold(5, 0)
    scores = LineQualityCRF.fit(
        corpus.documents, corpus.labels.filter(~held_out)
    ).score(corpus.documents)
    predicted = (col("score") >= 0.3).cast("int")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "n_lines",
        size("bad_lines").cast("long").alias("n_bad_lines"),
    )
