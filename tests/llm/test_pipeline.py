"""End-to-end pipeline tests and job tests on the sample corpus. The toxic word and the password are synthetic."""

from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from hedgerow.llm import jobs
from hedgerow.llm.tables import materialize, read_table
from tests.llm.corpus import prose

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, data_dir, texts, labels):
    rows = [
        (
            doc_id,
            text,
            None,
            ("a", "b", None)[(doc_id or 0) % 3],
            text and len(text) or 0,
        )
        for doc_id, text in texts
    ]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).selectExpr(
        "*", "1 AS toxicity", "2 AS place", "3 AS token_ids"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_each_stage_and_keeps_clean_documents(spark, tmp_path):
    clean = [(n, prose(n, 80)) for n in range(90)]
    toxic = [(n, f"blarf {prose(n, 80)} blarf") for n in range(100, 140)]
    edge_cases = [
        (200, clean[0][1].upper().replace("É", "é")),
        clean[1],
        (201, None),
        (202, ""),
        (None, prose(300, 80)),
    ]
    edge_cases += [(203, "my password = hunter2hunter2 ok"), (204, prose(301, 100_000))]
    labels = [(n, 0) for n, _ in clean] + [(n, 1) for n, _ in toxic[:30]]
    data_dir = write_corpus(spark, tmp_path, clean + toxic + edge_cases, labels)

    outputs = [read_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], data_dir)))
    assert all(df.dtypes == outputs[0].dtypes for df in outputs[:-1])
    raw, non_toxic, deduped, redacted, mixed, encoded = (
        Counter(row.doc_id for row in df.collect()) for df in outputs
    )
    assert raw - non_toxic == Counter(n for n, _ in toxic)
    assert non_toxic - deduped == Counter([200, 1, 202]) and deduped == redacted
    changed = outputs[3].exceptAll(outputs[2]).select("text", "n_chars").collect()
    assert list(map(tuple, changed)) == [("my [REDACTED] ok", 16)]
    assert set(mixed) == set(deduped) - {201} and max(mixed.values()) == 2
    assert (
        encoded == mixed
        and outputs[-1].filter("n_tokens = 0 OR n_tokens != size(token_ids)").count()
        == 0
    )


def test_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(
            spark, write_corpus(spark, tmp_path, [], [])
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.repetition_report, "documents"),
        (jobs.mix_report, "documents"),
        (jobs.near_duplicate_report, "documents"),
        (jobs.personal_data_report, "documents"),
        (jobs.secret_report, "documents"),
        (jobs.token_report, "documents"),
        (jobs.page_texts, "pages"),
    ],
)
def test_jobs_return_one_row_per_input_row(spark, sample_dir, job, table):
    ids = [row[0] for row in read_table(spark, sample_dir, table).collect()]
    assert sorted(row[0] for row in job(spark, sample_dir).collect()) == sorted(ids)


def test_toxicity_classifier_is_accurate_on_held_out_labels(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    held_out = (
        jobs.toxicity_report(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    confusion_matrix = Counter(
        map(tuple, held_out.select("toxic", "predicted").collect())
    )
    assert (
        confusion_matrix[1, 1]
        >= 0.9 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]
