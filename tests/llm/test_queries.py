"""Tests for the corpus queries and pipeline against the standard test tables and empty tables."""

import re
import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from skerry.concurrency import map_concurrently
from skerry.llm import queries, sql
from skerry.llm.cli import main
from skerry.llm.pretokens import read_tokenizer
from skerry.llm.token_files import TokenFiles
from skerry.sources.datasets import load_table
from skerry.workspace import pin
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_edge_case_rows,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_column,
    connect_duckdb,
    collect_rows,
)

LEADING_COLUMNS = {
    queries.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.benchmark_contamination: "doc_id:bigint,contaminated:boolean",
    queries.stored_token_digests: "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    queries.near_duplicates: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.document_token_counts: "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    queries.mixture_plan: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    queries.quality_verdicts: "doc_id:bigint,n_words:bigint",
    queries.texts_without_repeated_runs: "doc_id:bigint,text:string",
    queries.url_verdicts: "page_id:bigint,host:string,path:string,rule:string,verdict:string",
    corpus_pipeline.run: "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
}


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    return load_table(spark, data_dir, "documents")


@pytest.fixture(scope="module")
def labels(spark, data_dir):
    return load_table(spark, data_dir, "labels")


def share(df, condition):
    return df.agg(F.avg(F.expr(condition).cast("int"))).first()[0]


def test_empty_tables_return_empty_results_with_expected_schema(
    spark, data_dir, tmp_path
):
    for table in ("documents", "labels", "benchmark", "pages"):
        load_table(spark, data_dir, table).limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )

    def assert_empty_with_schema(query):
        result = query(spark, str(tmp_path))
        assert result.collect() == [] and result.schema.simpleString().startswith(
            f"struct<{LEADING_COLUMNS[query]}"
        )

    map_concurrently(spark, assert_empty_with_schema, LEADING_COLUMNS)


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, data_dir, labels
):
    held_out = pin(
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    assert all(
        zlib.crc32(str(doc_id).encode()) % 5 == 0
        for doc_id in collect_column(held_out, "doc_id")
    )
    assert share(held_out.filter("toxic = 1"), "predicted") >= 0.6
    assert share(held_out.filter("toxic = 0"), "predicted") <= 0.02


def test_language_id_accuracy_on_held_out_documents(spark, data_dir, docs):
    held_out = (
        queries.document_languages(spark, data_dir)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    assert share(held_out, "lang = lang_pred") >= 0.99


def test_contamination_flags_exactly_the_documents_containing_benchmark_items(
    spark, data_dir, docs
):
    def normalize(text):
        return re.sub(r"\W+", " ", text.lower()).strip()

    items = list(
        map(normalize, collect_column(load_table(spark, data_dir, "benchmark"), "text"))
    )
    expected = [
        (doc_id, any(map(normalize(text).__contains__, items)))
        for doc_id, text in collect_rows(docs, "doc_id", "text")
    ]
    assert_same_rows(
        queries.benchmark_contamination(spark, data_dir).drop("matches"), expected
    )


def test_token_counts_and_stored_ids_match_reference_tokenizer(spark, data_dir, docs):
    doc_ids, texts = zip(*sorted(collect_rows(docs, "doc_id", "text")))
    token_ids = [
        encoding.ids
        for encoding in Tokenizer.from_str(read_tokenizer()).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    counts = [
        (doc_id, len(text.encode()), len(ids), len(ids) > 512)
        for doc_id, text, ids in zip(doc_ids, texts, token_ids)
    ]
    assert_same_rows(queries.document_token_counts(spark, data_dir), counts)

    lengths = [len(ids) + 1 for ids in token_ids]
    checksums = [zlib.crc32(np.array([*ids, 0], "<u4")) for ids in token_ids]
    digests = zip(doc_ids, accumulate(lengths, initial=0), lengths, checksums)
    assert_same_rows(
        queries.stored_token_digests(spark, data_dir).drop("copy"), digests
    )


def test_mixture_plan_matches_sql_sizes_and_approximates_targets(spark, data_dir):
    plan = pin(queries.mixture_plan(spark, data_dir))
    assert_matches_sql(
        plan.select(*plan.columns[:3]),
        connect_duckdb(data_dir),
        sql.DOCUMENT_AND_SOURCE_SIZES,
    )
    _, sizes, targets, sampled_sizes = zip(
        *collect_rows(
            plan.groupBy("source").agg(F.sum("size"), F.max("target"), F.sum("taken"))
        )
    )
    assert sum(targets) == pytest.approx(
        1.5 * sum(sizes)
    ) and sampled_sizes == pytest.approx(targets, rel=0.02)
    assert plan.filter("taken > 2 * size").isEmpty()


def test_quality_metrics_match_sql_and_verdicts_agree_with_labels(
    spark, data_dir, labels
):
    verdicts = pin(queries.quality_verdicts(spark, data_dir))
    assert_matches_sql(
        verdicts.select(*verdicts.columns[:7]),
        connect_duckdb(data_dir),
        sql.QUALITY_COUNTS,
    )
    model_verdicts = verdicts.filter("NOT base_failed").join(labels, "doc_id")
    assert (
        share(model_verdicts.filter("quality = 1"), "kept") >= 0.98
        and share(model_verdicts.filter("quality = 0"), "kept") <= 0.05
    )


def test_url_rules_match_sql_and_templates_block_additional_pages(spark, data_dir):
    verdicts = pin(queries.url_verdicts(spark, data_dir))
    assert_matches_sql(
        verdicts.select("page_id", "host", "path", "rule"),
        connect_duckdb(data_dir),
        sql.MATCHING_URL_RULES,
    )
    assert 0 < share(verdicts.filter("rule IS NULL"), "verdict = 'block'") < 0.1


def test_each_pipeline_stage_transforms_edge_case_rows(spark, data_dir):
    benchmark_text = load_table(spark, data_dir, "benchmark").first().text
    injected_rows = [
        (10, generate_text(10, 900)),
        (11, f"{generate_text(10, 900).upper()} more"),
        (12, f"{generate_text(12, 300)} {benchmark_text}"),
    ]
    current_df = input_df = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), *injected_rows])
    )
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        current_df = pin(stage(spark, current_df, data_dir))
        assert current_df.columns == input_df.columns
        ids_by_stage.append(
            sorted(
                collect_column(current_df, "doc_id"),
                key=lambda doc_id: (doc_id is None, doc_id),
            )
        )
    assert_conflicting_columns_preserved(current_df)
    assert ids_by_stage[0] == [
        10,
        11,
        12,
        903,
        904,
        904,
        905,
        905,
        906,
        907,
        None,
        None,
    ]
    assert ids_by_stage[1] == [10, 12, 903, 904, 905, 905, 906, 907, None, None]
    assert ids_by_stage[2] == [10, 903, 904, 905, 905, 906, 907, None, None]
    assert set(ids_by_stage[3]) == set(ids_by_stage[2]) and len(ids_by_stage[2]) < len(
        ids_by_stage[3]
    ) <= 2 * len(ids_by_stage[2])
    digests = corpus_pipeline.STAGES[-1][1](spark, current_df, data_dir)
    assert collect_column(digests.orderBy("start"), "doc_id") == ids_by_stage[3]


def test_cli_writes_query_result_and_token_store(spark, odd_dir, tmp_path):
    main(["document-token-counts", "--data", odd_dir, "--output", f"{tmp_path}/counts"])
    main(
        [
            "write-tokens",
            "--input",
            f"{odd_dir}/documents.parquet",
            "--output",
            f"{tmp_path}/store",
        ]
    )
    store = TokenFiles.open(f"{tmp_path}/store")
    for row in spark.read.parquet(f"{tmp_path}/counts").collect():
        assert len(store.get(row.doc_id)) == row.n_tokens + 1
