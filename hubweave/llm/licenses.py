"""Detect licence names and notices by n-gram diagonal voting, using only DataFrame functions.

Each word n-gram in a document is hashed and joined to the template n-grams. A match votes for its
diagonal: the document position minus the template position. Inserting or deleting a word shifts the
diagonal by one, so nearby diagonals are merged. Candidate spans with enough votes are then verified
by word-level edit distance. Each diagonal carries the words needed for verification, so the full
text is never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hubweave.llm.corpus import ascii_lower, document_key, read_table, text_or_empty
from hubweave.llm.license_texts import BASE_NAMES, KNOWN_LICENSES, Template
from hubweave.operators.skew import skew_join
from hubweave.sources.files import create_scratch_folder

# All non-alphanumeric ASCII characters. They are listed individually because Java's regex engine
# uses a lookup table for single characters but tests ranges sequentially.
SEPARATORS = "".join(f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum())

NGRAM_WORDS = 3
# Cap the total template size, since templates are embedded in the query plan and broadcast.
MAX_TEMPLATE_WORDS = 50_000


def find_licenses(
    docs: DataFrame, templates: Sequence[Template] = KNOWN_LICENSES
) -> DataFrame:
    """Return `doc_id`, `n_words` and the verified `spans` for each row of `docs`.

    Each span contains `first_word` (zero-based), `n_words`, the `template` index, the template's
    `label`, and `similarity` (1 for an exact match). Spans are ordered by position and may overlap.
    Matching ignores ASCII case, punctuation and line breaks.

    Null and empty texts have no words and no spans. Rows with null or duplicate IDs each get the
    result for their own text. Other columns are ignored, and empty input produces an empty result.
    """
    lengths = [
        len(re.findall(f"[^{SEPARATORS}]+", template.text)) for template in templates
    ]
    if not lengths or not all(lengths) or sum(lengths) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"templates need a word each, and at most {MAX_TEMPLATE_WORDS} in all"
        )
    entries = F.posexplode(F.array(*map(_catalog_entry, templates, lengths)))
    catalog = docs.sparkSession.range(1).select(entries.alias("template", "entry"))
    catalog = catalog.select("template", "entry.*")
    sizes = sorted({min(length, NGRAM_WORDS) for length in lengths})

    texts = docs.select(document_key(), text_or_empty())
    ngrams = _explode_ngrams(
        texts.select("key", _tokenise(F.col("text")).alias("words")), "words", sizes
    )
    votes = ngrams.drop("size").join(
        F.broadcast(_build_template_ngrams(catalog, sizes)), "gram"
    )
    candidates = _find_candidate_spans(votes).join(F.broadcast(catalog), "template")

    work = create_scratch_folder(docs.sparkSession, "licenses")
    spans, _ = work.materialize(_verify_spans(candidates, max(lengths)))
    n_words = (
        F.size(_split_on_separators(F.col("text"))).cast("bigint").alias("n_words")
    )
    word_counts, _ = work.materialize(texts.select("key", n_words))
    joined = skew_join(word_counts, spans, ["key"], "left")
    return joined.select(
        "key.doc_id", "n_words", F.coalesce("spans", F.array()).alias("spans")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's detected licences and the positions of the four base names."""
    matches = find_licenses(read_table(spark, data_dir, "documents"))
    base_ids = [KNOWN_LICENSES.index(name) for name in BASE_NAMES]
    matches = matches.withColumn(
        "base", F.filter("spans", lambda s: s.template.isin(base_ids))
    )

    def format_labels(spans_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{spans_col}.label")), ",")

    return matches.select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.first_word").cast("bigint").alias("first_word"),
        F.array_max("base.first_word").cast("bigint").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("spans").alias("labels"),
        F.coalesce(F.array_max("spans.similarity"), F.lit(0.0)).alias("score"),
    )


def _split_on_separators(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{SEPARATORS}]"), "")


def _tokenise(text: Column) -> Column:
    return _split_on_separators(ascii_lower(text))


def _catalog_entry(template: Template, length: int) -> Column:
    return F.struct(
        F.lit(template.label).alias("label"),
        _tokenise(F.lit(template.text)).alias("wording"),
        F.lit(length).alias("length"),
        F.lit(int(length * template.tolerance)).alias("max_edits"),
        F.array_join(_tokenise(F.lit(template.required)), " ").alias("required"),
    )


def _explode_ngrams(df: DataFrame, words_col: str, sizes: Sequence[int]) -> DataFrame:
    """Explode `words_col` into one row per `place` and n-gram `size`, with the hash in `gram`.

    With code generation, the exploded rows reference the word array without copying it.
    """
    shifted = [
        F.slice(words_col, i + 1, F.size(words_col)).alias(f"w{i}")
        for i in range(max(sizes))
    ]
    ngrams = df.select(
        "*", F.posexplode_outer(F.arrays_zip(*shifted)).alias("place", "run")
    )
    ngrams = ngrams.withColumn("size", F.explode(F.lit(list(sizes))))
    # xxhash64 skips nulls. Include the size so a truncated final n-gram cannot match a shorter one.
    ngram_words = [
        F.when(F.col("size") > i, F.col(f"run.w{i}")) for i in range(max(sizes))
    ]
    return ngrams.withColumn("gram", F.xxhash64("size", *ngram_words)).drop("run")


def _build_template_ngrams(catalog: DataFrame, sizes: Sequence[int]) -> DataFrame:
    length = F.col("length")
    size = F.col("size")
    pos = F.col("place")
    size_matches = size == F.least(length, F.lit(NGRAM_WORDS))
    ngrams = _explode_ngrams(catalog, "wording", sizes).filter(
        size_matches & (pos + size <= length)
    )
    # One edit affects at most `size` n-grams, so a span with fewer votes cannot pass verification.
    min_votes = (length - size + 1 - size * F.col("max_edits")).alias("quorum")
    return ngrams.select(
        "gram", "template", pos.alias("offset"), "length", "max_edits", min_votes
    )


def _find_candidate_spans(votes: DataFrame) -> DataFrame:
    """Return `first_word` and `span` for diagonal bands meeting their template's vote threshold."""
    group_cols = ["key", "template", "length", "max_edits", "quorum"]
    diagonal = F.col("place") - F.col("offset")
    start = F.greatest(diagonal, F.lit(0))
    # Any longer span would exceed the edit distance tolerance.
    excerpt = F.slice("words", start + 1, F.col("length") + F.col("max_edits"))
    votes = votes.select(
        *group_cols, "place", diagonal.alias("diagonal"), excerpt.alias("reach")
    )
    diagonals = votes.groupBy(*group_cols, "diagonal", "reach").agg(
        F.size(F.collect_set("place")).alias("votes"),
        F.min("place").alias("first"),
        F.max("place").alias("last"),
    )

    window = Window.partitionBy(*group_cols).orderBy("diagonal")
    is_new_band = F.col("diagonal") - F.lag("diagonal").over(window) > F.col(
        "max_edits"
    )
    bands = diagonals.withColumn("apart", is_new_band)
    bands = bands.withColumn("band", F.count_if("apart").over(window)).groupBy(
        *group_cols, "band"
    )
    bands = bands.agg(
        F.sum("votes").alias("votes"),
        F.min(F.struct("first", "diagonal", "reach")).alias("first"),
        F.max(F.struct("last", "diagonal")).alias("last"),
    )
    first_word = F.greatest("first.diagonal", F.lit(0))
    span = F.slice(
        "first.reach", 1, F.col("last.diagonal") + F.col("length") - first_word
    )
    candidates = bands.filter(F.col("votes") >= F.col("quorum"))
    return candidates.select(
        "key", "template", first_word.alias("first_word"), span.alias("span")
    )


def _verify_spans(candidates: DataFrame, max_template_length: int) -> DataFrame:
    """Collect the `spans` within their template's edit distance tolerance, grouped by `key`."""
    alphabet = F.split(
        F.lit(" ".join(chr(0x100 + i) for i in range(max_template_length + 1))), " "
    )

    def encode(words_col: str) -> Column:
        """Encode each word as one character so that Levenshtein distance counts word edits."""
        chars = F.transform(
            words_col, lambda word: alphabet[F.array_position("wording", word)]
        )
        return F.array_join(chars, "")

    scored = candidates.withColumn(
        "edits", F.levenshtein(encode("span"), encode("wording"))
    )
    has_required = F.contains(F.array_join("span", " "), "required")
    verified = scored.filter((F.col("edits") <= F.col("max_edits")) & has_required)
    similarity = (1 - F.col("edits") / F.col("length")).alias("similarity")
    span = F.struct(
        "first_word", F.size("span").alias("n_words"), "template", "label", similarity
    )
    return verified.groupBy("key").agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )
