"""Test the pipeline end to end on a small corpus that exercises every stage. The email and password are fake."""

from collections import defaultdict

from tokenizers import Tokenizer

import corpus_pipeline
from strongroom.llm import frames
from strongroom.llm.vocabularies import vocabulary_path
from strongroom.sources.scratch import Checkpoint, materialize
from tests.llm.support import generate_text

# The last three columns collide with column names that the operators use.
CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, score string, size string"


def write_corpus(frame, output_dir, texts, bad=()):
    rows = [
        (doc_id, text, None if doc_id == 3 else "aa", None, None, "a", "b", "c")
        for doc_id, text in texts
    ]
    labels = [
        (doc_id, int(doc_id not in bad))
        for doc_id, _ in texts
        if doc_id < 20 or doc_id in bad
    ]
    frame(CORPUS_SCHEMA, *rows).write.parquet(f"{output_dir}/documents.parquet")
    frame("doc_id long, quality int", *labels).write.parquet(
        f"{output_dir}/labels.parquet"
    )


def max_python_steps_per_stage(plan, parent_steps=0):
    """Return the maximum number of Python operators with no exchange between them. A task needs a worker for each."""
    name, children = plan.nodeName(), plan.children()
    if name == "AdaptiveSparkPlan":
        return max_python_steps_per_stage(plan.executedPlan(), parent_steps)
    steps = (
        0
        if "Exchange" in name
        else parent_steps + any(kind in name for kind in ("Python", "Arrow", "Pandas"))
    )
    return max(
        [
            steps,
            *(
                max_python_steps_per_stage(children.apply(i), steps)
                for i in range(children.size())
            ),
        ]
    )


def test_pipeline_applies_every_stage_and_batches_clean_documents(
    spark, frame, tmp_path
):
    clean = {doc_id: generate_text(doc_id, 80) for doc_id in range(12)} | {
        12: generate_text(12, 6000)
    }
    low_quality = {
        doc_id: generate_text(doc_id, 80).replace(" ", "### ")
        for doc_id in range(30, 37)
    }
    edge_cases = {
        20: None,
        21: "",
        22: "1 2 3 " * 40,
        23: "too short",
        40: clean[0],
        41: f"{clean[1]} more",
    }
    texts = (
        clean
        | low_quality
        | edge_cases
        | {50: f"{generate_text(50, 80)} jo@example.com pwd=k3Jd8sLq2m"}
    )
    write_corpus(frame, tmp_path, [*texts.items(), (2, clean[2])], bad=range(30, 36))

    docs_df, doc_ids_by_stage = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage_input_df, docs_df = docs_df, materialize(
            stage(spark, docs_df, str(tmp_path))
        )
        doc_ids_by_stage[name] = sorted(row.doc_id for row in docs_df.collect())
        assert name == "packing" or docs_df.dtypes == stage_input_df.dtypes
    assert doc_ids_by_stage["language_id"] == sorted(
        [*clean, 2, 23, *low_quality, 40, 41, 50]
    )
    assert doc_ids_by_stage["quality_rules"] == sorted([*clean, 2, 40, 41, 50])
    assert doc_ids_by_stage["near_dedup"] == doc_ids_by_stage["pii"] == [*clean, 50]
    assert all(row.n_chars == len(row.text) for row in stage_input_df.collect())

    tokens_by_doc = defaultdict(list)
    for row in docs_df.orderBy("token_start").collect():
        tokens_by_doc[row.doc_id] += row.input_ids[: row.n_tokens]
    decode = Tokenizer.from_file(str(vocabulary_path("byte_bpe_50k.json"))).decode
    redacted = {50: f"{generate_text(50, 80)} [EMAIL] pwd=[SECRET]"}
    assert {
        doc_id: decode(ids) for doc_id, ids in tokens_by_doc.items()
    } == clean | redacted


def test_each_task_needs_at_most_one_python_worker(spark, frame, tmp_path, monkeypatch):
    worker_counts = []

    def checkpoint_spy(df, **metrics):
        worker_counts.append(
            max_python_steps_per_stage(df._jdf.queryExecution().executedPlan())
        )
        return Checkpoint(df, **metrics)

    monkeypatch.setattr(frames, "Checkpoint", checkpoint_spy)
    write_corpus(
        frame, tmp_path, [(doc_id, generate_text(doc_id, 80)) for doc_id in range(3)]
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 3
    assert max(worker_counts) == 1


def test_empty_corpus_returns_no_batches(spark, frame, tmp_path):
    write_corpus(frame, tmp_path, [])
    batches_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "input_ids" in batches_df.columns and batches_df.collect() == []
