"""End-to-end corpus pipeline tests: each stage takes effect and clean documents are preserved."""

import numpy as np
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from cupel.llm.queries import BYTE_LEVEL_TOKENIZER
from cupel.llm.word_encoder import tokenizer_file
from cupel.sources.tables import create_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text


def run_stages(
    spark, data_dir, rows: list[tuple], trusted_ids: range
) -> dict[str, list]:
    docs_df = make_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels_df = create_dataframe(
        spark, [(n, 1) for n in trusted_ids], "doc_id bigint, quality int"
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    corpus_pipeline.run(spark, str(data_dir), str(data_dir))
    tables = {
        name: spark.read.parquet(f"{data_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES
    }
    assert [table.dtypes for table in tables.values()][:-1] == [docs_df.dtypes] * 4
    return {name: table.collect() for name, table in tables.items()}


def test_each_stage_removes_its_injected_defects(spark, tmp_path):
    clean = {n: generate_text(n, 100 + 5 * n) for n in range(300)}
    unique_prefix = generate_text(900, 150)
    passage = clean[20][100:600]
    # Deliberate defects: text too short for the rules, and digits that only the classifier rejects.
    too_short = {400: generate_text(400, 20)}
    digit_heavy = {
        n: generate_text(n, 200).replace(" ", f"{n % 90} ") for n in range(500, 560)
    }
    duplicates = {600: clean[7], 601: clean[299] + " more"}
    texts = (
        clean
        | too_short
        | digit_heavy
        | duplicates
        | {700: f"{unique_prefix};{passage}"}
    )

    outputs = run_stages(spark, tmp_path, list(texts.items()), range(0, 300, 2))
    retained_ids = {
        name: {row.doc_id for row in table} for name, table in outputs.items()
    }
    assert texts.keys() - retained_ids["quality_rules"] == too_short.keys()
    assert (
        retained_ids["quality_rules"] - retained_ids["quality_classifier"]
        == digit_heavy.keys()
    )
    assert (
        retained_ids["quality_classifier"] - retained_ids["simhash_near_dedup"]
        == duplicates.keys()
    )
    expected = clean | {700: f"{unique_prefix};"}
    assert {row.doc_id: row.text for row in outputs["suffix_array_dedup"]} == expected
    assert all(row.n_chars == len(row.text) for row in outputs["suffix_array_dedup"])

    token_ids = dict.fromkeys(expected, b"")
    for chunk in sorted(outputs["best_fit_packing"]):
        token_ids[chunk.doc_id] += chunk.ids
    decode = Tokenizer.from_file(str(tokenizer_file(BYTE_LEVEL_TOKENIZER))).decode
    assert {
        n: decode(np.frombuffer(token_ids[n], "<u4")[:-1].tolist()) for n in token_ids
    } == expected


def test_handles_edge_case_documents_without_labels(spark, tmp_path):
    chunks = run_stages(spark, tmp_path, EDGE_CASE_TEXTS, range(0))["best_fit_packing"]
    assert {chunk.doc_id for chunk in chunks} == {11, -13, 2**62, None, 14}


def test_empty_input_produces_empty_tables(spark, tmp_path):
    assert not any(run_stages(spark, tmp_path, [], range(3)).values())
