"""Corpus preprocessing pipeline: toxicity filtering, near-deduplication, decontamination, PII redaction, tokenization.

Each stage takes a SparkSession, the previous stage's output and the directory of the corpus tables. Each result is
written to the cluster's shared storage as Parquet and read back, so losing an executor only requires rerunning its
tasks for one stage.

Every stage except the last preserves its input columns, including extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.llm import decontamination, pieces, pii, simhash, toxicity
from comarca.llm.pii_examples import generate_synthetic_examples
from comarca.llm.queries import read_table, train_severity_model
from comarca.runtime import new_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not.

    Null and empty texts are kept, and duplicate rows get the same result.
    """
    return toxicity.drop_toxic(docs, train_severity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest ID, per SimHash cluster. All texts without words form a single cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item anywhere in their text. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. No rows are dropped, and null texts stay null."""
    redacted_df = pii.redact(
        docs, pii.fit_span_model(generate_synthetic_examples(docs))
    )
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text, adding `ids` (wrapped in BOS and EOS) and `n_tokens`. A null text gets only BOS and EOS."""
    return pieces.encode(docs, pieces.PieceModel())


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply STAGES in order to the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    output_dir = new_folder(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
