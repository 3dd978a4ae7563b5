import re
from collections import Counter

import duckdb
import pyarrow as pa
import pytest

import corpus_pipeline
from pacemark.llm import jobs, recipe
from pacemark.llm.tokens import Encoder
from pacemark.sources.files import stash
from pacemark.statements import load_statement
from tests.llm.corpus import (
    to_multiset,
    create_df,
    encode_with_reference_tokenizer,
    generate_edge_case_documents,
)

LABEL_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)


def run_stages(spark, docs_df, source):
    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(stash(stage(spark, results[-1], source)))
    return results


def count_words(rows):
    return sum(len(row.text.encode().split()) for row in rows)


def test_each_stage_applies_its_transformation(spark, data_dir):
    source = str(data_dir / "sf0.01")
    results = run_stages(spark, recipe.read(spark, source, "documents"), source)
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    _, filtered, deduplicated, redacted, mixed, pieces = (
        result.collect() for result in results
    )

    retained_ids = {row.doc_id for row in filtered}
    ratings = recipe.labels_to_grades(recipe.read(spark, source, "labels")).collect()
    assert sum(
        (doc_id in retained_ids) == (grade == recipe.CLEAN) for doc_id, grade in ratings
    ) > 0.99 * len(ratings)

    assert set(deduplicated) < set(filtered) and len(
        {row.text for row in deduplicated}
    ) == len(deduplicated)

    scanner = recipe.load_scanner()
    assert (
        set(deduplicated) - set(redacted)
        == {row for row in deduplicated if scanner.scan(row.text)}
        != set()
    )
    assert len(redacted) == len(deduplicated) and not any(
        scanner.scan(row.text) for row in redacted
    )

    assert count_words(mixed) == pytest.approx(1.5 * count_words(redacted), abs=20)
    assert max(Counter(row.doc_id for row in mixed).values()) == 2
    assert all(row.n_chars == len(row.text) for row in redacted + mixed)

    ids = encode_with_reference_tokenizer(
        Encoder.load(recipe.PACKING_TOKENIZER, recipe.EOS_TOKEN_ID),
        [row.text for row in mixed],
    )
    token_count = sum(piece.length for piece in pieces)
    assert (
        token_count
        == sum(map(len, ids)) // 4
        > 0.99 * 2048 * len({piece.sequence_id for piece in pieces})
    )


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.drop_near_copies, corpus_pipeline.mix_sources]
)
def test_stage_shuffles_text_only_once(strained, capsys, stage):
    stage(
        strained, stash(create_df(strained, generate_edge_case_documents())), ""
    ).explain("formatted")
    exchanges = re.findall(
        r"^\(\d+\) Exchange\nInput .+", capsys.readouterr().out, re.MULTILINE
    )
    assert (
        len(
            [
                exchange
                for exchange in exchanges
                if re.search(r"\b(row|text|valueSet)#", exchange)
            ]
        )
        == 1
    )


def test_pipeline_handles_edge_case_rows_without_labels(spark, tmp_path):
    create_df(spark, [], LABEL_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))
    _, filtered_df, deduplicated_df, redacted_df, mixed_df, pieces_df = run_stages(
        spark, create_df(spark, generate_edge_case_documents()), str(tmp_path)
    )
    assert (filtered_df.count(), deduplicated_df.count(), redacted_df.count()) == (
        12,
        8,
        8,
    )
    assert to_multiset(pieces_df.select("doc_id").distinct()) == to_multiset(
        mixed_df.select("doc_id").distinct()
    )


def test_empty_input_produces_no_sequences(spark, tmp_path):
    create_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    create_df(spark, [], LABEL_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "job", [jobs.nearest_embeddings, jobs.near_duplicate_embeddings]
)
def test_vector_jobs_match_reference_sql(spark, data_dir, job):
    connection = duckdb.connect()
    connection.read_parquet(
        str(data_dir / "sf0.01" / "embeddings.parquet")
    ).create_view("embeddings")
    assert to_multiset(job(spark, str(data_dir / "sf0.01"))) == to_multiset(
        connection.sql(load_statement(job.__name__)).fetchall()
    )
