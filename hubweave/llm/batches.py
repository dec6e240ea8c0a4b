"""Working on Arrow batches of text inside a task, in slices of bounded size."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

KEY_FIELD = "key struct<doc_id: bigint, content: bigint>"

# Small enough for the arrays of one slice to stay in the processor's cache.
SLICE_BYTES = 2**17
# For kernels that do their work once per distinct word, and so gain from seeing more text.
WIDE_SLICE_BYTES = 2**22
# Each row counts as this much more than its text, which bounds the rows of a slice.
ROW_BYTES = 64
# Work by character takes some fifty times a text's size, so long texts are read in excerpts.
EXCERPT_BYTES = 2 * SLICE_BYTES

# In UTF-8: the end of a word of two or more characters, with white space after it.
_WORD_END = re.compile(rb"\S[^\s\x80-\xBF][\x80-\xBF]*(?=\s)")

Columns = Mapping[str, np.ndarray | pa.Array | list]


def map_batches(
    rows: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run `kernel` on the batches of each partition. It yields the columns of `schema` by name."""
    fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in kernel(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(dict(columns), arrow_schema)

    return rows.mapInArrow(run, fields)


def map_texts(
    rows: DataFrame,
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> DataFrame:
    """Run `kernel` on each of the `text_slices` of `rows`."""
    return map_batches(
        rows,
        lambda batches: map(kernel, iter_text_slices(batches, slice_bytes, column)),
        schema,
    )


def iter_text_slices(
    batches: Iterable[pa.RecordBatch],
    slice_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows that hold at most `slice_bytes` of text, plus one row."""
    for batch in batches:
        sizes = as_numpy(pc.binary_length(batch[column])) + ROW_BYTES
        for first, end in iter_chunk_ranges(sizes, slice_bytes):
            yield batch.slice(first, end - first)


def iter_text_chunks(
    texts: pa.Array, size: int | None = None
) -> Iterator[tuple[int, pa.Array]]:
    """Yield all of `texts`, about `size` bytes at a time, as a row and the texts from that row on.

    A text that is cut goes on in the next excerpt, so only its first and last text can be partial.
    Cuts follow a word of several characters: they divide neither words nor s p a c e d letters.
    """
    data, sizes = to_utf8_bytes(texts)
    bounds, start, row = sizes_to_offsets(sizes), 0, 0

    def up_to(end: int, last_row: int) -> pa.Array:
        offsets = (bounds[row : last_row + 2].clip(start, end) - start).astype(np.int32)
        buffers = pa.py_buffer(offsets), pa.py_buffer(data[start:end])
        return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)

    while word := _WORD_END.search(data, start + (size or EXCERPT_BYTES)):
        cut_row = int(np.searchsorted(bounds, word.end(), side="right")) - 1
        # What looks like one word may be the end of one text and the start of the next.
        cut = word.end() if bounds[cut_row] <= word.start() else int(bounds[cut_row])
        yield row, up_to(cut, cut_row)
        start, row = cut, cut_row
    yield row, up_to(len(data), len(texts) - 1)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Cut sorted batches anew, so that no group is divided. Groups must be of bounded size."""
    held = []
    for batch in batches:
        rows = pa.concat_batches([*held, batch])
        last_group = find_run_starts(as_numpy(rows[column]))[-1]
        if last_group:
            yield rows.slice(0, last_group)
        held = [rows.slice(last_group)]
    yield from held


def as_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def iter_chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges whose sizes, without the last, add up to under `limit`."""
    return pairwise(
        [*find_run_starts(sizes_to_offsets(sizes)[:-1] // limit).tolist(), len(sizes)]
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return where each of consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the indexes at which a run of equal values starts."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return np.flatnonzero(starts)


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of consecutive runs of these sizes, return its run and its place in it."""
    runs = np.repeat(np.arange(len(sizes)), sizes)
    return runs, np.arange(len(runs)) - sizes_to_offsets(sizes)[runs]


def build_list_array(
    values: pa.Array | np.ndarray, owners: np.ndarray, rows: int
) -> pa.ListArray:
    """Gather `values` into one list per row. `owners` gives each value's row, in rising order."""
    offsets = sizes_to_offsets(np.bincount(owners, minlength=rows))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all runs of characters other than ASCII white space, and the row of each."""
    pieces = pc.ascii_split_whitespace(texts)
    words = pieces.flatten()
    filled = pc.not_equal(words, "")
    return words.filter(filled), as_numpy(pc.list_parent_indices(pieces).filter(filled))


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of texts without nulls, end to end, and how many each text has."""
    _, offsets, data = texts.buffers()
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    bounds = np.frombuffer(offsets, width, texts.offset + len(texts) + 1)[
        texts.offset :
    ]
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], np.diff(bounds)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of texts without nulls, end to end, and how many each text has."""
    joined = to_utf8_bytes(texts)[0].tobytes().decode()
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), as_numpy(
        pc.utf8_length(texts)
    )


def wrap_texts(before: str, texts: pa.Array, after: str) -> pa.Array:
    start, end, between = (pa.scalar(text, texts.type) for text in (before, after, ""))
    return pc.binary_join_element_wise(start, texts, end, between)


def is_letter(points: np.ndarray) -> np.ndarray:
    """Tell which code points are in one of Unicode's letter categories."""
    known = np.arange(int(points.max(initial=0)) + 1, dtype=np.uint32)
    return np.strings.isalpha(known.view("U1"))[points]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the finaliser of SplitMix64."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    mixed ^= mixed >> 31
    return mixed


def hash_runs(symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash consecutive, non-empty runs of bytes or code points to 64 bits each."""
    places = expand_runs(sizes)[1].view(np.uint64)
    return np.add.reduceat(mix(places << 32 | symbols), sizes_to_offsets(sizes)[:-1])


def from_code_points(points: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Undo `code_points`."""
    data = points.astype(np.uint32).tobytes().decode("utf-32-le").encode()
    widths = 1 + (points > 0x7F).astype(np.int8) + (points > 0x7FF) + (points > 0xFFFF)
    offsets = sizes_to_offsets(widths)[sizes_to_offsets(sizes)].astype(np.int32)
    return pa.StringArray.from_buffers(
        len(sizes), pa.py_buffer(offsets), pa.py_buffer(data)
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in rising order. For integers this is faster than `np.unique`."""
    ordered = np.sort(values)
    return ordered[find_run_starts(ordered)]
