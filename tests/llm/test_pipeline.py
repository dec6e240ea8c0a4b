import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hubweave import cli
from hubweave.llm.__main__ import JOBS
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_random_text
from tests.support import bag


@pytest.mark.parametrize(
    "job", [*JOBS, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_input_returns_empty_result(spark, corpus, job):
    assert job(spark, corpus()).collect() == []


def test_runs_job_from_cli(spark, corpus, capsys):
    cli.main(["license-scan", "--data-dir", corpus(documents=[(1, "CC BY-NC")])], JOBS)
    assert "cc-by,cc-by-nc" in capsys.readouterr().out


def test_decodes_invalid_utf8_as_replacement_characters(spark):
    # The text is intentionally invalid UTF-8.
    invalid_text = F.lit(b"a line with \xff\xfe in the middle\nend\xc3").cast("string")
    docs_df = documents(spark, [(doc_id, "", "xx") for doc_id in range(3)]).withColumn(
        "text", invalid_text
    )
    assert corpus_pipeline.identify_language(spark, docs_df, "").count() == 3
    cleaned_df = corpus_pipeline.remove_repeated_lines(spark, docs_df, "").filter(
        "doc_id = 0"
    )
    assert cleaned_df.first().text == "end\N{REPLACEMENT CHARACTER}"


def test_each_stage_removes_only_expected_content(spark, corpus):
    rng = random.Random(1)
    footer = generate_random_text(rng, 8)
    question = generate_random_text(rng, 20)
    clean_texts = {doc_id: generate_random_text(rng, 100) for doc_id in range(6)}
    texts = clean_texts | {
        doc_id: f"{clean_texts[doc_id]}\n{footer}" for doc_id in (1, 2, 3)
    }
    texts |= {
        10: f"{clean_texts[0]} more",
        11: f"{generate_random_text(rng, 50)} {question}",
        -1: footer,
    }
    data_dir = corpus(benchmark=[(1, question)])

    rows_with_letters = [
        row for row in EDGE_CASE_ROWS if any(c.isalpha() for c in row[1] or "")
    ]
    after_language_id = Counter([*texts.items(), *rows_with_letters])
    after_line_dedup = Counter(
        [*(texts | {1: clean_texts[1], 2: clean_texts[2]}).items(), *rows_with_letters]
    )
    del after_line_dedup[-1, footer]
    after_near_dedup = Counter(row for row in after_line_dedup if row[0] != 10)
    after_decontamination = Counter(row for row in after_near_dedup if row[0] != 11)

    rows = [
        (doc_id, text, "xx", "web", len(text)) for doc_id, text in texts.items()
    ] + EDGE_CASE_ROWS
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for (_, stage), expected in zip(
        filter_stages,
        [after_language_id, after_line_dedup, after_near_dedup, after_decontamination],
        strict=True,
    ):
        result_df = stage(spark, documents(spark, rows), data_dir)
        rows = result_df.collect()
        assert result_df.columns == corpus_pipeline.COLUMNS
        assert Counter(row[:2] for row in rows) == expected

    mixed_counts = bag(
        mix_stage(spark, documents(spark, rows), data_dir), "doc_id", "text"
    )
    assert mixed_counts.keys() == after_decontamination.keys() and set(
        mixed_counts.values()
    ) == {1, 2}
