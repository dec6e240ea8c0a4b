"""Exact edit-distance join (Levenshtein distance <= 2) that avoids comparing all pairs in a block.

Each text has a 64-bit mask of its character bigrams. An edit removes at most two bigrams, so the
masks filter out nearly all unrelated texts in a block without replicating any rows.

Blocks too large for the mask filter alone are split by signature. Two edits leave one third of the
left text unchanged. Both sides emit hashes of their thirds, and each hash defines a sub-block.

If a sub-block is still too large, the rest of the left text is split into equal segments. Two edits
affect at most two segments, so for some segment pair everything else appears unchanged in the right
text: the prefix, the suffix, and the part between the two segments, shifted by at most one. These
signatures are far more selective than thirds, but replicate each row many more times.

Texts with a long common prefix or suffix can still produce an oversized block. They differ only in
the two segments excluded from the signature (the `open` column), so that remaining text is split
recursively in the same way. It shrinks to a third at each level.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubweave.operators.blocking import generate_blocked_pairs

MAX_EDITS = 2
SEGMENTS = 6

_PAIR_COLUMNS = ["left.group", "left.text", "right.text"]


def find_similar_texts(
    left: DataFrame, right: DataFrame, block: str, text: str
) -> DataFrame:
    """Return distinct (`block`, `left_text`, `right_text`, `distance`) rows within two edits.

    Texts are compared only within the same non-null `block`. Every matching pair is returned.
    """
    # Guard with `when`: Spark may reorder join conditions and evaluate the mask filter last.
    distance = F.when(
        _masks_within_tolerance(), F.levenshtein("left.text", "right.text", MAX_EDITS)
    )
    pairs = _generate_candidate_pairs(left, right, block, text).select(
        *_PAIR_COLUMNS, distance
    )
    pairs = pairs.toDF(block, "left_text", "right_text", "distance")
    return pairs.filter(F.col("distance") >= 0).distinct()


def find_candidate_texts(
    left: DataFrame, right: DataFrame, block: str, text: str
) -> DataFrame:
    """Return a row for each comparison that `find_similar_texts` makes."""
    return _generate_candidate_pairs(left, right, block, text)[_PAIR_COLUMNS].toDF(
        block, "left_text", "right_text"
    )


def _generate_candidate_pairs(
    left: DataFrame, right: DataFrame, block: str, text: str
) -> DataFrame:
    def assign_initial_blocks(rows: DataFrame, is_left: bool) -> DataFrame:
        texts = rows.select(block, text).toDF("group", "text").dropna().distinct()
        item = F.struct("group", "text", _bigram_mask(F.col("text")).alias("mask"))
        texts = texts.select(item.alias("item"), F.lit(is_left).alias("is_left"))
        null_delta = F.lit(None).cast("int")
        return _assign_block(
            texts, F.xxhash64("item.group"), F.col("item.text"), null_delta
        )

    rows = assign_initial_blocks(left, True).union(assign_initial_blocks(right, False))
    pairs = generate_blocked_pairs(
        rows, _split_blocks, screened=F.col("screened")
    ).filter(_masks_within_tolerance())
    return pairs.filter(F.col("left.group") == F.col("right.group"))


def _masks_within_tolerance() -> Column:
    left_mask = F.col("left.mask")
    right_mask = F.col("right.mask")
    unmatched_bits = F.greatest(
        F.bit_count(left_mask), F.bit_count(right_mask)
    ) - F.bit_count(left_mask.bitwiseAND(right_mask))
    return unmatched_bits <= 2 * MAX_EDITS


def _bigram_mask(text: Column) -> Column:
    """Hash each character bigram to one bit of a 64-bit mask."""
    chars = F.split(text, "")
    one = F.lit(1).cast("bigint")
    bits = F.zip_with(
        chars,
        F.slice(chars, 2, F.length(text)),
        lambda char, next_char: F.call_function(
            "shiftleft", one, F.hash(char, next_char)
        ),
    )
    return F.aggregate(
        bits, F.lit(0).cast("bigint"), lambda mask, bit: mask.bitwiseOR(bit)
    )


def _assign_block(
    rows: DataFrame,
    block: Column,
    remaining_text: Column,
    length_delta: Column,
    screened: bool = True,
) -> DataFrame:
    """Assign rows to `block` and flag the left rows that can be split further.

    Splitting stops once no left text has more than two characters remaining, since two edits can
    change them all. Left texts in a signature block all have the same length; `length_delta` is a
    text's length minus that length.
    """
    block_columns = (
        block.alias("block"),
        remaining_text.alias("open"),
        length_delta.alias("growth"),
    )
    rows = rows.select(
        "item", "is_left", *block_columns, F.lit(screened).alias("screened")
    )
    return rows.withColumn(
        "divisible", F.col("is_left") & (F.length("open") > MAX_EDITS)
    )


def _split_blocks(rows: DataFrame) -> DataFrame:
    is_initial_block = F.isnull("growth")
    return _block_by_thirds(rows.filter(is_initial_block)).union(
        _block_by_signature(rows.filter(~is_initial_block))
    )


def _block_by_thirds(rows: DataFrame) -> DataFrame:
    """Emit each row once per potentially unchanged third, using that third as the blocking key.

    The middle third is needed only if the first and last thirds have one edit each.
    """

    def build_alignments(edited: bool) -> Column:
        """Return an array of (index of the third, length delta before it, length delta after it)."""
        total_deltas = range(-MAX_EDITS, MAX_EDITS + 1) if edited else [0]
        middle_alignments = [
            (1, *deltas)
            for deltas in (_length_deltas(adjacent=False) if edited else [(0, 0)])
        ]
        return _struct_array(
            [
                *((0, 0, n) for n in total_deltas),
                *middle_alignments,
                *((2, n, 0) for n in total_deltas),
            ]
        )

    alignments = F.when(F.col("is_left"), build_alignments(edited=False)).otherwise(
        build_alignments(edited=True)
    )
    exploded = rows.select("*", F.inline(alignments).alias("third", "before", "after"))

    third = F.col("third")
    length_delta = F.col("before") + F.col("after")
    length = F.length("open") - length_delta
    start, end = (
        F.floor(length.cast("bigint") * boundary / 3) for boundary in (third, third + 1)
    )
    position = start + F.col("before") + 1
    size = end - start
    block = F.xxhash64("block", length, third, F.substr("open", position, size))
    return _assign_block(
        exploded, block, F.overlay("open", F.lit(""), position, size), length_delta
    )


def _struct_array(values: list[tuple[int, ...]]) -> Column:
    return F.expr(f"array({', '.join(f'struct{value}' for value in values)})")


def _edit_patterns(edited: bool) -> Column:
    """Return every segment pair that may contain edits, with possible length deltas if `edited`."""
    patterns = [
        (i, j, *deltas)
        for i, j in combinations(range(SEGMENTS), MAX_EDITS)
        for deltas in (_length_deltas(adjacent=j == i + 1) if edited else [(0, 0)])
    ]
    return _struct_array(patterns)


def _length_deltas(adjacent: bool) -> list[tuple[int, int]]:
    """Return the possible length deltas for a pair of edited segments.

    Adjacent segments are treated as one span, which also covers two edits in the same segment.
    """
    if adjacent:
        return [(0, total) for total in range(-MAX_EDITS, MAX_EDITS + 1)]
    return list(product((-1, 0, 1), repeat=2))


def _block_by_signature(rows: DataFrame) -> DataFrame:
    """Emit each row once per edit pattern of its remaining text, blocked on the unedited parts."""
    patterns = F.when(F.col("is_left"), _edit_patterns(edited=False)).otherwise(
        _edit_patterns(edited=True)
    )
    exploded = rows.select(
        "*", F.inline(patterns).alias("i", "j", "growth_i", "growth_j")
    )

    i = F.col("i")
    j = F.col("j")
    shift = F.col("growth_i")
    length_delta = shift + F.col("growth_j")
    exploded = exploded.filter(length_delta == F.col("growth"))
    length = F.length("open") - length_delta

    def get_offset(segment: Column) -> Column:
        return F.floor(length.cast("bigint") * segment / SEGMENTS)

    prefix = F.left("open", get_offset(i))
    middle = F.substr(
        "open", get_offset(i + 1) + shift + 1, get_offset(j) - get_offset(i + 1)
    )
    suffix = F.right("open", length - get_offset(j + 1))
    edit_span = F.substr(
        "open", get_offset(i) + 1, get_offset(j + 1) + length_delta - get_offset(i)
    )
    middle_position = get_offset(i + 1) + shift - get_offset(i) + 1
    remaining_text = F.overlay(edit_span, F.lit(""), middle_position, F.length(middle))
    block = F.xxhash64("block", length, i, j, prefix, middle, suffix)
    # Texts in these blocks are too similar for the bigram masks to filter them.
    return _assign_block(exploded, block, remaining_text, length_delta, screened=False)
