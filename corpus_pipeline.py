"""Pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py --tables /data/raw --root /lake/corpus

Each stage takes a session, the previous stage's output and the input table directory. Stage
outputs are materialized, so losing an executor never recomputes a completed stage.

Every stage except the last preserves its input columns, regardless of their names. The first
stage drops documents with null or empty text, and the third deduplicates repeated rows. Empty
input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cupel.llm.quality_classifier import extract_features
from cupel.llm.quality_rules import filter_by_policy
from cupel.llm.queries import fit_quality_model, pack_with_checksums, read_corpus_table
from cupel.llm.simhash import drop_near_duplicates
from cupel.llm.suffix_dedup import drop_repeated_passages
from cupel.session import build_session
from cupel.sources.folders import create_scratch_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the current rule-based quality policy."""
    return filter_by_policy(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as low quality, including those with no words.

    The model is trained on the raw corpus because the rules leave too few negative examples.
    """
    raw_features = extract_features(read_corpus_table(spark, sf_dir))
    return fit_quality_model(
        raw_features, read_corpus_table(spark, sf_dir, "labels")
    ).keep_good(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in earlier documents and recompute ``n_chars``. No rows are dropped."""
    deduplicated = drop_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence."""
    return pack_with_checksums(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("simhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing a new table each under ``root``; return the last."""
    docs = read_corpus_table(spark, sf_dir)
    root = root or create_scratch_folder(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables", required=True, help="folder with documents and labels"
    )
    parser.add_argument("--root", required=True, help="folder for each stage's table")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.tables, args.root)


if __name__ == "__main__":
    main()
