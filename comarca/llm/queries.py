"""Entry points that run each operator with production parameters, given a SparkSession and a Parquet data directory.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic), `benchmark` (item_id,
text), `pages` (page_id, url) and `conversations` (conv_id, turn, role, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.llm import (
    decontamination,
    licenses,
    pieces,
    pii,
    quality,
    sharding,
    simhash,
    toxicity,
    urls,
)
from comarca.llm.batches import text_or_empty
from comarca.llm.pii_candidates import RULE_BASED_KINDS
from comarca.llm.pii_examples import generate_synthetic_examples
from comarca.runtime import new_folder

NUM_SHARDS = 16
# Labels are binary; toxic examples are further split into mild and severe grades.
TOXIC_GRADES = 2
URL_RULES = (
    urls.UrlRule("block", "net", "/"),
    urls.UrlRule("allow", "example.net", "/en/"),
    urls.UrlRule("block", "example.com", "/de/"),
    urls.UrlRule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_severity_model(spark: SparkSession, data_dir: str) -> toxicity.SeverityModel:
    """Train the toxicity severity model on the labelled documents."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return toxicity.fit_severity(
        toxicity.sample_examples(docs, labels, "toxic"), TOXIC_GRADES
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected severity, from 0 (clean) to 2 (severe), and flag toxic documents."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = toxicity.score_severity(docs, train_severity_model(spark, data_dir))
    return scored_df.select("doc_id", "severity", "grade", "toxic_probability", "toxic")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by its URL rule, falling back to language models trained on unwanted and other hosts."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return urls.classify_urls(
        pages, URL_RULES, unwanted_words=urls.UNWANTED_WORDS
    ).drop("url")


def _format_spans(spans_col: str) -> Column:
    return F.array_join(
        F.transform(
            spans_col, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's rule-based PII spans, plus all spans as kind:start:end."""
    docs = read_table(spark, data_dir, "documents")
    spans_df = pii.find_spans(
        docs, pii.fit_span_model(generate_synthetic_examples(docs))
    )
    kinds = F.col("certain_spans.kind")
    counts = {
        f"n_{kind}": F.size(kinds) - F.size(F.array_remove(kinds, kind))
        for kind in RULE_BASED_KINDS
    }
    return spans_df.select(
        "doc_id",
        *(count.cast("long").alias(name) for name, count in counts.items()),
        F.sha2(_format_spans("certain_spans"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate cluster."""
    components_df = simhash.find_components(
        read_table(spark, data_dir, "documents")
    ).drop("leads")
    return components_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    audit_df = pieces.audit_round_trip(
        read_table(spark, data_dir, "documents"), pieces.PieceModel()
    )
    return audit_df.select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "lossless"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licence, if any, and the position and coverage of each notice."""
    licenses_df = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    return licenses_df.select("doc_id", "license", "coverage", "notices")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of NUM_SHARDS byte-balanced shards, with identical texts co-located and a checksum per text."""
    checksum = F.crc32(text_or_empty("text").cast("binary")).alias("text_crc32")
    sharded_df = sharding.assign_shards(
        read_table(spark, data_dir, "documents"), NUM_SHARDS, ["doc_id", checksum]
    )
    balance_strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", balance_strategy, "shard", "slot", grown_shard
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contaminated (document, benchmark item) pair with the match score and position."""
    return decontamination.find_leaks(
        *(read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist each document's quality metrics and failure bits, then apply the minimal and standard policies."""
    metrics_df = quality.write_quality_metrics(
        quality.build_ledger(read_table(spark, data_dir, "documents")),
        new_folder(spark),
    )
    return quality.apply_policy(metrics_df, quality.STANDARD_POLICY).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality.MINIMAL_POLICY.keeps()).alias("base_failed"),
        *("kept", "policy_version", "failure_bits", "failed_rules"),
    )
