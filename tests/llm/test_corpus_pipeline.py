import inspect
from collections import Counter

import corpus_pipeline
from tests.llm import made_up
from tests.llm.made_up import EDGE_CASE_TEXTS, apply_random_edits, make_random_text
from tests.llm.test_toxicity import make_toxic_text
from trendmill.concurrency import run_concurrently
from trendmill.llm import queries
from trendmill.llm.tables import read_table
from trendmill.sources.scratch import materialize

JOBS = [
    job
    for name, job in inspect.getmembers(queries, inspect.isfunction)
    if job.__module__ == queries.__name__ and not name.startswith("_")
]


def collect_job_results(spark, corpus_dir: str, jobs: list) -> list[list]:
    return run_concurrently(
        spark, *(lambda job=job: job(spark, corpus_dir).collect() for job in jobs)
    )


def test_each_stage_applies_its_changes_and_preserves_clean_documents(
    spark, rng, tmp_path, independent_bpe
):
    clean = [
        *enumerate(
            [make_random_text(rng, 150) for _ in range(100)]
            + EDGE_CASE_TEXTS
            + [make_random_text(rng, 100_000)]
        )
    ]
    clean.append((None, make_random_text(rng, 50)))
    toxic = [(200 + i, make_toxic_text(rng)) for i in range(40)]
    duplicates = [
        clean[0],
        (300, clean[1][1]),
        (301, apply_random_edits(rng, clean[2][1], 1)),
    ]
    benchmark_text = make_random_text(rng, 30)
    contaminated = [
        (
            400,
            f"{make_random_text(rng, 40)}\n{benchmark_text.upper()}\n{make_random_text(rng, 40)}",
        )
    ]
    # Dummy password, used only in this test.
    with_secret = "ka lo password = 'correct-horse-1' mi"
    redacted = "ka lo password = '[SECRET]' mi"
    labels = [(doc_id, 1, int(doc_id >= 200)) for doc_id, _ in clean[:80] + toxic[:30]]
    rows = clean + toxic + duplicates + contaminated + [(500, with_secret)]
    corpus_dir = made_up.write_corpus(tmp_path, rows, labels, [(1, benchmark_text)])

    docs = read_table(spark, corpus_dir, "documents")
    docs = made_up.with_extra_columns(
        docs, "score spans kept component_id items contaminated n_tokens"
    )
    input_dtypes, expected = docs.dtypes, Counter(rows)
    changes = [
        (toxic, []),
        (duplicates, []),
        (contaminated, []),
        ([(500, with_secret)], [(500, redacted)]),
    ]
    for (name, stage), (removed, added) in zip(corpus_pipeline.STAGES, changes):
        docs = materialize(stage(spark, docs, corpus_dir), name)
        expected = expected - Counter(removed) + Counter(added)
        output_rows = docs.collect()
        assert Counter((row.doc_id, row.text) for row in output_rows) == expected, name
        assert docs.dtypes == input_dtypes and {
            value for row in output_rows for value in row[5:]
        } == {"mine"}
        assert all(row.n_chars == len(row.text or "") for row in output_rows)

    encoded = corpus_pipeline.tokenize(spark, docs, corpus_dir).collect()
    assert all(
        row.decodes_to_text and row.n_tokens == len(row.token_ids) for row in encoded
    )
    assert Counter((row.doc_id, *row.token_ids) for row in encoded) == Counter(
        (doc_id, *independent_bpe.encode_ordinary(text or ""))
        for doc_id, text in expected.elements()
    )


def test_full_pipeline_retains_most_of_sample_corpus(spark, sample_data):
    corpus_dir = str(sample_data / "sf0.001")
    texts = {
        doc["doc_id"]: doc["text"] for doc in made_up.table(corpus_dir, "documents")
    }
    output_rows = corpus_pipeline.run(spark, corpus_dir).collect()
    assert (
        0.6 * len(texts)
        < len(output_rows)
        == len({texts[row.doc_id] for row in output_rows})
        < len(texts)
    )
    assert all(row.decodes_to_text for row in output_rows)


def test_pipeline_and_all_jobs_handle_empty_tables(spark, tmp_path):
    corpus_dir = made_up.write_corpus(tmp_path)
    assert not any(collect_job_results(spark, corpus_dir, [corpus_pipeline.run, *JOBS]))


def test_jobs_handle_compatible_types_and_column_name_collisions(spark, rng, tmp_path):
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, *(make_toxic_text(rng) for _ in range(20))]),
        (None, "x"),
        (3, "x"),
    ]
    labels = [(doc_id, doc_id % 2, int(doc_id > 9)) for doc_id in range(30)] + [
        (None, None, None)
    ]
    made_up.write_corpus(tmp_path, docs, labels, [(1, "x"), (None, None)])
    cast_types = {
        "doc_id": "int",
        "item_id": "string",
        "quality": "double",
        "toxic": "long",
    }
    for table in ("documents", "labels", "benchmark"):
        df = read_table(spark, str(tmp_path), table)
        df = df.withColumns(
            {n: df[n].cast(t) for n, t in cast_types.items() if n in df.columns}
        )
        df = made_up.with_extra_columns(
            df, "held_out grade spans score n_words kept findings count"
        )
        df.write.parquet(f"{tmp_path}/wide/{table}.parquet")
    jobs = [job for job in JOBS if job is not queries.embedding_neighbours]
    for job, df in zip(jobs, collect_job_results(spark, f"{tmp_path}/wide", jobs)):
        assert Counter(row.doc_id for row in df) == Counter(
            doc_id for doc_id, _ in docs
        ), job.__name__
        assert not any("mine" in tuple(row) for row in df), job.__name__
