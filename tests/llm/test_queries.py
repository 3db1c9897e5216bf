"""Tests for the queries and pipeline on the sample corpus, and for the pipeline on edge-case inputs."""

import hashlib
import math
import random
import zlib
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from kilowatch.llm import bpe, queries, sql
from kilowatch.llm.transducers import parse_ranks
from kilowatch.workspace import stage
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    assert_passed_through,
    documents,
    fold,
    make_edge_case_rows,
    generate_text,
    run_sql,
    words_of,
)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.substring_dedup, sql.SUBSTRING_DEDUP),
        (queries.embedding_duplicates, sql.EMBEDDING_DUPLICATES),
        (queries.perplexity_rules, sql.HEURISTIC_QUALITY_RULES),
        (queries.license_scan, sql.LICENSE_PHRASES),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    columns, expected = run_sql(statement, sample_dir)
    assert_same_rows(query(spark, sample_dir).select(*columns), expected)


@pytest.fixture(scope="module")
def texts(spark, sample_dir) -> dict[int, str]:
    return dict(
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_trigram_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_dir, texts
):
    tokens_by_doc = {
        doc_id: [*words_of(fold(text)), None] for doc_id, text in texts.items()
    }
    is_held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in texts}
    unigram_counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if not is_held_out[doc_id]
        for token in tokens
    )
    total_tokens = unigram_counts.total()
    scores_df = queries.interpolated_scores(spark, sample_dir)
    assert_same_rows(
        scores_df.select(scores_df.columns[:6]),
        [
            (
                doc_id,
                is_held_out[doc_id],
                len(tokens),
                sum(token in unigram_counts for token in tokens),
                total_tokens,
                sum(
                    math.log10(
                        (unigram_counts[token] + 1)
                        / (total_tokens + len(unigram_counts) + 1)
                    )
                    for token in tokens
                ),
            )
            for doc_id, tokens in tokens_by_doc.items()
        ],
    )
    score, baseline_score = (
        scores_df.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert score > 0.9 * baseline_score


def test_pairwise_quality_predicts_held_out_labels(spark, sample_dir, texts):
    scores_df = queries.pairwise_quality(spark, sample_dir)
    expected = [(doc_id, zlib.crc32(b"%d" % doc_id) % 5 == 0, True) for doc_id in texts]
    assert_same_rows(
        scores_df.selectExpr("doc_id", "held_out", "predicted = int(score >= 0.3)"),
        expected,
    )
    labelled_df = scores_df.join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    assert (
        labelled_df.filter("held_out")
        .agg(F.avg(F.expr("int(predicted = quality)")))
        .first()[0]
        >= 0.95
    )


def test_bpe_encoding_matches_tiktoken_and_round_trips(spark, sample_dir, texts):
    ranks = parse_ranks(bpe.Tokenizer.load(spark).rank_file)
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoded = map(encoding.encode_ordinary, texts.values())
    expected = [
        (doc_id, len(token_ids), digest(",".join(map(str, token_ids))), digest(text))
        for (doc_id, text), token_ids in zip(texts.items(), encoded)
    ]
    assert_same_rows(queries.bpe_round_trip(spark, sample_dir), expected)


def test_sources_are_balanced_and_resharding_moves_rows_only_to_new_shard(
    spark, sample_dir, texts
):
    tokens_by_source = (
        queries.raked_mixture(spark, sample_dir)
        .groupBy("source")
        .agg(F.sum(F.col("n_tokens") * F.col("probability")))
        .collect()
    )
    assert max(row[1] for row in tokens_by_source) < 1.01 * min(
        row[1] for row in tokens_by_source
    )
    sharded_rows = queries.hash_tree_shards(spark, sample_dir).collect()
    assert {row.shard for row in sharded_rows} == set(range(16)) and {
        row.grown_shard for row in sharded_rows if row.grown_shard != row.shard
    } == {16}
    assert_same_rows(
        [row[:3] for row in sharded_rows],
        [
            (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
            for doc_id, text in texts.items()
        ],
    )


def stage_results(spark, docs_df, data_dir: str) -> list:
    results = [docs_df]
    for _, transform in corpus_pipeline.STAGES:
        results.append(stage(transform(spark, results[-1], data_dir)))
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    return results


def test_every_stage_takes_effect(spark, sample_dir):
    results = stage_results(
        spark, queries.read_table(spark, sample_dir, "documents"), sample_dir
    )
    raw, filtered, deduped, substring_deduped, mixed, encoded = (
        {row.doc_id: row for row in result.collect()} for result in results
    )
    assert (
        raw.keys()
        > filtered.keys()
        > deduped.keys()
        >= substring_deduped.keys()
        > mixed.keys()
        == encoded.keys()
    )

    high_quality_ids = [
        row.doc_id
        for row in queries.read_table(spark, sample_dir, "labels")
        .filter("quality = 1")
        .collect()
    ]
    assert sum(doc_id in filtered for doc_id in high_quality_ids) >= 0.99 * len(
        high_quality_ids
    )
    assert max(Counter(row.text for row in deduped.values()).values()) == 1
    assert sum(len(words_of(row.text)) for row in substring_deduped.values()) < sum(
        len(words_of(row.text)) for row in deduped.values()
    )
    assert all(
        row.n_chars == len(row.text) for row in substring_deduped.values()
    ) and all(row.round_trip for row in encoded.values())


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_handles_edge_case_rows(spark, tmp_path, empty):
    rng = random.Random(0)
    texts = (
        []
        if empty
        else make_edge_case_rows(rng)
        + [(doc_id, generate_text(rng, 60)) for doc_id in range(30)]
    )
    rows = [
        (doc_id, text, rng.choice(["en", None]), rng.choice(["web", None]), None)
        for doc_id, text in texts
    ]
    spark.createDataFrame([(None, None)], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    results = stage_results(
        spark,
        documents(spark, rows, ", lang string, source string, n_chars long"),
        str(tmp_path),
    )
    # Deduplication drops five rows: two extra copies of the repeated document and three extra texts with no words.
    assert [result.count() for result in results[1:4]] == [
        len(rows),
        *[max(len(rows) - 5, 0)] * 2,
    ]
    assert_passed_through(results[-2])
    assert all(row.round_trip for row in results[-1].collect())
    if not empty:
        results[0].write.parquet(str(tmp_path / "documents.parquet"))
        assert_same_rows(
            corpus_pipeline.run(spark, str(tmp_path)), results[-1].collect()
        )
