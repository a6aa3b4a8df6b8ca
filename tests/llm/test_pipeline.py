"""Tests for the corpus pipeline and the corpus queries that have a SQL equivalent."""

import duckdb
import pytest

import corpus_pipeline
from peerlake.definitions import definition
from peerlake.llm import queries
from tests.llm import brute_force
from tests.llm.corpora import to_multiset


@pytest.mark.parametrize(
    "query, name",
    [(queries.exact_dedup, "exact_dedup"), (queries.url_verdicts, "url_rules")],
)
def test_query_matches_reference_sql(spark, corpus_dir, query, name):
    conn = duckdb.connect()
    for table in ("documents", "pages"):
        conn.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
    expected = conn.sql(definition(name))
    assert to_multiset(
        query(spark, corpus_dir).select(expected.columns)
    ) == to_multiset(expected.fetchall())


def run_pipeline_stages(spark, data_dir, output_dir):
    results = [queries.read_table(spark, data_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, results[-1], data_dir).write.parquet(f"{output_dir}/{name}")
        results.append(spark.read.parquet(f"{output_dir}/{name}"))
    return results


def ids(df):
    return to_multiset(df.select("doc_id"))


def test_each_stage_drops_documents_rejected_by_its_operator(
    spark, medium_dir, tmp_path
):
    raw, non_toxic, exact_deduped, fuzzy_deduped, clean, encoded = run_pipeline_stages(
        spark, medium_dir, tmp_path
    )
    assert (
        ids(raw)
        > ids(non_toxic)
        > ids(exact_deduped)
        > ids(fuzzy_deduped)
        > ids(clean)
        == ids(encoded)
    )
    assert ids(non_toxic) == ids(
        queries.toxicity_scores(spark, medium_dir).where("predicted = 0")
    )
    assert ids(exact_deduped) == ids(non_toxic) & ids(
        queries.exact_dedup(spark, medium_dir).where("kept")
    )
    components = brute_force.jaccard_components(
        exact_deduped.select("doc_id", "text").collect(), 5, "0.8"
    )
    assert ids(fuzzy_deduped) == to_multiset(
        {(component,) for _, _, component, _ in components}
    )
    contaminated = queries.decontamination(spark, medium_dir).where("contaminated")
    assert ids(clean) == ids(fuzzy_deduped) - ids(contaminated)
    pipeline_output = corpus_pipeline.run(spark, medium_dir)
    assert to_multiset(pipeline_output.select("doc_id", "decoded")) == to_multiset(
        clean.select("doc_id", "text")
    )


@pytest.mark.parametrize(
    "folder, survivors", [("awkward_corpus_dir", True), ("empty_corpus_dir", False)]
)
def test_edge_case_rows_and_extra_columns_are_unmodified(
    spark, request, tmp_path, folder, survivors
):
    *filtered, encoded = run_pipeline_stages(
        spark, request.getfixturevalue(folder), tmp_path
    )
    for before, after in zip(filtered, filtered[1:]):
        assert after.dtypes == before.dtypes
        assert to_multiset(after) <= to_multiset(before)
    assert set(to_multiset(filtered[2].select("text")).values()) <= {1}
    assert ids(encoded) == ids(filtered[-1])
    assert bool(ids(encoded)) == survivors
