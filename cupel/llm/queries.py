"""Queries that run the corpus operators with production settings on a folder of input tables.

``documents`` has ``doc_id``, ``text`` and ``lang``; ``labels`` has ``doc_id`` and ``quality``;
``embeddings`` has ``vec_id`` and ``embedding``; ``pages`` has ``page_id``, ``url`` and ``html``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    isnull,
    lit,
    lower,
    lpad,
)

from cupel.llm import quality_rules
from cupel.llm.language_id import LanguageModel
from cupel.llm.neighbours import nearest_neighbours
from cupel.llm.packing import pack_documents
from cupel.llm.piece_codec import encode_texts
from cupel.llm.quality_classifier import (
    QUALITY_THRESHOLD,
    QualityModel,
    extract_features,
)
from cupel.llm.simhash import near_duplicate_groups
from cupel.llm.suffix_dedup import repeated_spans
from cupel.llm.warc import parse_page_id, read_archives, write_archives
from cupel.llm.word_encoder import tokenizer_file
from cupel.sources.folders import create_scratch_folder
from cupel.sources.tables import input_path, read_parquet

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2


def read_corpus_table(
    spark: SparkSession, sf_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return read_parquet(spark, input_path(sf_dir, name))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position and checksum of each document piece in packed 1,024-token sequences."""
    return pack_with_checksums(read_corpus_table(spark, sf_dir)).drop("ids")


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack documents using the production tokenizer and add an ``ids_crc32`` checksum per piece."""
    pieces = pack_documents(
        docs, tokenizer_file(BYTE_LEVEL_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return pieces.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the quality classifier on 80% of the documents and score all of them."""
    features = extract_features(read_corpus_table(spark, sf_dir))
    model = fit_quality_model(features, read_corpus_table(spark, sf_dir, "labels"))
    return model.score(features).select(
        "doc_id",
        _in_fold(0, of=5).alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
        lit(model.prior).alias("class_prior"),
    )


def fit_quality_model(features: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit with ``quality = 1`` rows as positives, ignoring negative labels and the 20% holdout."""
    train = features.filter(~_in_fold(0, of=5))
    positive_ids = labels.filter("quality = 1").select("doc_id")
    return QualityModel.fit(train.join(positive_ids, "doc_id", "semi"), train)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th vector, excluding the vector itself."""
    vectors = read_corpus_table(spark, sf_dir, "embeddings")
    neighbours = nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"), k=10)
    return neighbours.withColumnRenamed("distance", "score")


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on 75% of the documents."""
    docs = read_corpus_table(spark, sf_dir)
    is_holdout = _in_fold(2, of=4)
    predictions = LanguageModel.fit(docs.filter(~is_holdout)).predict(docs)
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), *predictions.columns[1:]
    )


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the quality rule results, then apply both the base and current policies."""
    path = f"{create_scratch_folder(spark)}/ledger"
    rule_results = quality_rules.write_rule_results(
        read_corpus_table(spark, sf_dir), path
    )
    base_failed = ~quality_rules.BASE_POLICY.keeps(col("failure_bits"))
    result = quality_rules.apply_policy(rule_results).withColumn(
        "base_failed", base_failed
    )
    base_metrics = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    first_cols = ["doc_id", *base_metrics, "base_failed", "kept"]
    return result.select(
        *first_cols, *(name for name in result.columns if name not in first_cols)
    )


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the bytes each document duplicates from earlier ones, and hash the remaining text."""
    removed_expr = (
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    return (
        repeated_spans(read_corpus_table(spark, sf_dir))
        .withColumns(
            {"kept": coalesce("kept", lit(b"")), "n_removed": expr(removed_expr)}
        )
        .selectExpr(
            "doc_id",
            "length(kept) + n_removed AS n_bytes",
            "n_removed",
            "bigint(size(spans)) AS n_spans",
            "sha2(kept, 256) AS kept_sha256",
        )
    )


def sentencepiece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether the round trip is lossless."""
    docs = read_corpus_table(spark, sf_dir)
    encoded = encode_texts(docs, tokenizer_file(SENTENCEPIECE_MODEL), verify=True)
    return encoded.selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "lossless", "ids"
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, sf_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC files, then read back each record's metadata."""
    folder = create_scratch_folder(spark)
    write_archives(read_corpus_table(spark, sf_dir, "pages"), folder)
    error_check = assert_true(
        isnull("error"), concat_ws(": ", "path", "offset", "error")
    )
    return (
        read_archives(spark, folder, payloads=False)
        .filter(error_check.isNull())
        .select(
            parse_page_id("record_id").alias("page_id"),
            "payload_bytes",
            "payload_digest",
            "record_type",
            parse_page_id("refers_to").alias("refers_to"),
        )
    )


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
