import random
import zlib
from collections import Counter

from hubweave.llm.line_dedup import (
    REPEATED_LINES_SQL,
    apply_bitmaps,
    build_keep_bitmaps,
    repeated_lines,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_random_text
from tests.support import bag, run_sql

FOOTER = "subscribe to our newsletter"


def test_matches_reference_sql_across_batch_and_partition_boundaries(
    spark, corpus, as_if_huge
):
    rng = random.Random(1)
    lines = [generate_random_text(rng, 6) for _ in range(150)] + [FOOTER] * 70
    lines += ["", "é" * 19, "é" * 20, "É" * 20, f"\N{NO-BREAK SPACE}{FOOTER}"] * 3
    formatters = [str, str.upper, " {}\r".format, "\x0b{}\x0c".format]
    rows = [
        (
            i % 90 or None,
            "\n".join(rng.choice(formatters)(x) for x in rng.choices(lines, k=6)),
        )
        for i in range(100)
    ]
    rows += [
        *rows[:5],
        (-1, f"{FOOTER}\n" * 500),
        (-2, "x" * 1_000_000),
        *EDGE_CASE_ROWS,
    ]
    data_dir = corpus(documents=rows)
    assert bag(repeated_lines(spark, data_dir)) == Counter(
        run_sql(data_dir, REPEATED_LINES_SQL)[1]
    )


def test_keeps_frequent_line_only_in_document_with_highest_id(spark):
    rare_line = "a long line that two documents have"
    texts = {
        1: f"first\n {FOOTER.upper()}\n{rare_line}\n",
        2: FOOTER,
        3: f"{FOOTER}\n{rare_line}\n{FOOTER}",
        4: None,
    }
    rows = [
        (doc_id, text, None, None, text and len(text)) for doc_id, text in texts.items()
    ]
    docs_df = documents(spark, [*rows, rows[0]])
    bitmaps_df = build_keep_bitmaps(docs_df)
    bitmaps_by_id = {
        row.key.doc_id: zlib.decompress(row.keep) for row in bitmaps_df.collect()
    }
    assert bitmaps_by_id == {1: bytes([0b1011_0000]), 2: bytes([0])}

    cleaned_df = apply_bitmaps(docs_df, bitmaps_df)
    expected_text = f"first\n{rare_line}\n"
    assert cleaned_df.dtypes == docs_df.dtypes
    assert bag(cleaned_df, "doc_id", "text", "n_chars") == Counter(
        [
            *[(1, expected_text, len(expected_text))] * 2,
            (2, "", 0),
            (3, texts[3], len(texts[3])),
            (4, None, None),
        ]
    )
