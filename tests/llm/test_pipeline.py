"""Check that each stage removes only its target content and that all jobs handle empty tables."""

import random

import pytest

import corpus_pipeline
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    BLANK_TEXTS,
    make_documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import table, collect_sorted_tuples
from tickloom.llm import queries
from tickloom.llm.tokenizer import Tokenizer

SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
# Expected row count per job when every table has a single row that is null except for its id.
JOBS = {
    queries.length_bucket_batches: 0,
    queries.benchmark_leaks: 0,
    queries.url_verdicts: 1,
    queries.shingle_classes: 1,
    queries.repeat_removal: 1,
    queries.metadata_shards: 1,
    queries.toxicity_scores: 1,
    queries.token_length_histogram: 1,
    queries.document_languages: 1,
    queries.embedding_neighbours: 0,
    corpus_pipeline.run: 0,
}


def _write_table(spark, data_dir, name: str, rows) -> None:
    columns = [field.split()[0] for field in SCHEMAS[name].split(",")]
    df = table(spark, SCHEMAS[name], [dict(zip(columns, row)) for row in rows])
    df.write.parquet(str(data_dir / f"{name}.parquet"))


@pytest.fixture(scope="module")
def bare_dirs(spark, tmp_path_factory) -> list[str]:
    """Create two input directories: one with empty tables and one with a single row per table."""
    data_dirs = [tmp_path_factory.mktemp("bare") for _ in range(2)]
    for num_rows, data_dir in enumerate(data_dirs):
        for name in SCHEMAS:
            _write_table(spark, data_dir, name, [(0,)] * num_rows)
    return list(map(str, data_dirs))


@pytest.mark.side_by_side
@pytest.mark.parametrize("rows", [0, 1])
@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_jobs_handle_empty_tables_and_id_only_rows(spark, bare_dirs, job, rows):
    assert len(job(spark, bare_dirs[rows]).toArrow()) == rows * JOBS[job]


@pytest.mark.side_by_side
def test_each_stage_removes_injected_defects_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(0)

    def random_text(num_words: int = 200) -> str:
        return " ".join(random_words(rng, num_words))

    texts = {doc_id: random_text() for doc_id in range(60)} | dict(
        enumerate(BLANK_TEXTS, 60)
    )
    # "zug" is a synthetic stand-in for a toxic word.
    toxic = {
        doc_id: f"{random_text(50)} zug {random_text(50)} zug"
        for doc_id in range(100, 120)
    }
    benchmark_item = random_text(30)
    unique_prefix = random_text(100)
    duplicates = {200: texts[1], 201: f"{texts[2]} appended"}
    partial_duplicates = {300: f"{unique_prefix} {texts[3][:400].rpartition(' ')[0]}"}
    contaminated = {400: random_text() + benchmark_item}
    corpus = texts | toxic | duplicates | partial_duplicates | contaminated
    _write_table(spark, tmp_path, "documents", corpus.items())
    _write_table(
        spark, tmp_path, "labels", [(i, int(i in toxic)) for i in range(5, 115)]
    )
    _write_table(spark, tmp_path, "benchmark", [(1, benchmark_item)])

    expected_by_stage = [
        texts | duplicates | partial_duplicates | contaminated,
        texts | partial_duplicates | contaminated,
        texts | {300: unique_prefix} | contaminated,
        texts | {300: unique_prefix},
    ]
    docs = input_docs = with_conflicting_columns(make_documents(spark, corpus.items()))
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == input_docs.dtypes
        assert dict(collect_sorted_tuples(docs, "doc_id", "text")) == expected, name

    token_counts = (
        corpus_pipeline.run(spark, str(tmp_path)).groupBy("doc_id").sum("n_tokens")
    )
    encode = Tokenizer().encode
    assert dict(collect_sorted_tuples(token_counts)) == {
        doc_id: len(encode(text.encode()))
        for doc_id, text in expected_by_stage[-1].items()
        if text
    }
