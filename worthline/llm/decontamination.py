"""Detect benchmark passages in training documents using winnowing.

Both sides keep only the minimum of each sliding window of k-gram hashes (Schleimer, Wilkerson and
Aiken, 2003). A shared window has the same minimum in both texts, so joining on these fingerprints
has no false negatives. Each match is expanded into the few candidate windows for its fingerprint,
which are then compared word for word to rule out hash collisions. Both joins are against distinct
keys, so a phrase shared by thousands of items costs no more than one found in a single item.

A bit filter of the benchmark's fingerprints discards nearly all others during the scan, so the
corpus is read once and only the context around likely matches is shuffled.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_position,
    bit_or,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    zip_with,
)

from worthline.llm.columns import document_key, map_texts, text_or_empty
from worthline.llm.hashing import ngram_hashes, word_hashes
from worthline.llm.tables import join_to_documents, join_lookup
from worthline.sources.storage import pin

# Translation table that lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

# The filter is capped at 32 MB. False positives add rows to the join but do not affect results.
FILTER_BITS_PER_FINGERPRINT = 4096
MAX_FILTER_BITS = 1 << 28

WINDOWS_TYPE = "array<struct<window: array<binary>, fingerprint: long, offset: int>>"
FINGERPRINTS_TYPE = "array<struct<fingerprint: long, position: int, first: int, context: array<binary>>>"


@dataclass(frozen=True)
class WinnowingConfig:
    """The minimum match length (``window_words``) and k-gram size (``gram_words``), in words."""

    window_words: int = 10
    gram_words: int = 5

    def __post_init__(self):
        if not 1 <= self.gram_words <= self.window_words:
            raise ValueError("gram_words must be from 1 to window_words.")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and ``item_ids`` for each document.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased. A word is contaminated if it is part of a sequence that matches
    a window of a benchmark item. An item shorter than the window size forms a single window.
    ``n_hit`` counts the contaminated words, ``spans`` holds their ranges as word positions with the
    end exclusive, and ``item_ids`` lists the distinct matching items in sorted order.

    Null texts and texts without words never match. Very long texts are searched in full. An item
    with a null id can match but is omitted from ``item_ids``.
    """
    scanned, matches = _find_matching_windows(docs, benchmark, config)
    match_spans = collect_set(struct("start", "end"))
    positions = transform(
        match_spans, lambda span: sequence(span["start"], span["end"] - 1)
    )
    summaries = (
        matches.groupBy("row")
        .agg(
            sort_array(array_distinct(flatten(positions))).alias("positions"),
            sort_array(array_distinct(flatten(collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
        .select(
            "row",
            size("positions").alias("n_hit"),
            _positions_to_spans(col("positions")).alias("spans"),
            "item_ids",
        )
    )
    return scanned.join(summaries, "row", "left").select(
        "key.doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).cast("long").alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Drop documents that ``find_contamination`` would flag, leaving the other rows unchanged."""
    _, matches = _find_matching_windows(docs, benchmark, config)
    return join_to_documents(docs, matches.select("key"), "left_anti")


def _find_matching_windows(
    docs: DataFrame, benchmark: DataFrame, config: WinnowingConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the scanned documents, each with a unique ``row`` id, and their matching windows."""
    item_windows = map_texts(
        text_or_empty(), lambda text: _item_windows(text, config), WINDOWS_TYPE
    )
    benchmark_windows = pin(
        benchmark.select("item_id", inline(item_windows))
        .groupBy("window", "fingerprint", "offset")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    # A fingerprint has few distinct (offset, length) pairs, however many windows share it.
    shape = struct("offset", size("window").alias("length"))
    window_shapes = pin(
        benchmark_windows.groupBy("fingerprint").agg(collect_set(shape).alias("shapes"))
    )
    lengths = [
        length
        for (length,) in benchmark_windows.select(size("window")).distinct().collect()
    ]
    # Shorter windows select every fingerprint that longer ones do, so use the shortest per k-gram size.
    window_lengths = {
        min(length, config.gram_words): length for length in sorted(lengths)[::-1]
    }
    bit_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bit_filter(window_shapes)
    )

    scan_result = map_texts(
        text_or_empty(),
        lambda text: _fingerprint_document(
            text, window_lengths, bit_filter.value, config
        ),
        f"n_words long, marks {FINGERPRINTS_TYPE}",
    )
    scanned = pin(
        docs.select(document_key().alias("key"), scan_result.alias("scan")).select(
            monotonically_increasing_id().alias("row"), "key", "scan.*"
        )
    )
    start = col("position") - col("offset")
    window = F.slice("context", start - col("first") + 1, "length")
    candidates = (
        join_lookup(
            scanned.select("row", "key", inline("marks")), window_shapes, "fingerprint"
        )
        .select("*", inline("shapes"))
        .filter(start >= 0)
        .select("row", "key", start.alias("start"), window.alias("window"))
    )
    matches = join_lookup(
        candidates, benchmark_windows.select("window", "item_ids"), "window"
    )
    return scanned.drop("marks"), matches.withColumn(
        "end", col("start") + size("window")
    )


def winnow(gram_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the distinct positions of the leftmost minimum in each window of ``width`` hashes."""
    if len(gram_hashes) < width:
        return np.empty(0, np.intp)
    positions = sliding_window_view(gram_hashes, width).argmin(axis=1) + np.arange(
        len(gram_hashes) - width + 1
    )
    return positions[np.append(True, positions[1:] != positions[:-1])]


def _item_windows(text: bytes, config: WinnowingConfig) -> list[tuple]:
    """Return each window of a benchmark item with its fingerprint and the fingerprint's offset."""
    words = text.translate(WORD_BYTES).split()
    if not words:
        return []
    length = min(len(words), config.window_words)
    gram_words = min(length, config.gram_words)
    gram_hashes = ngram_hashes(word_hashes(words), gram_words)
    offsets = (
        sliding_window_view(gram_hashes, length - gram_words + 1)
        .argmin(axis=1)
        .tolist()
    )
    hashes = gram_hashes.view(np.int64).tolist()
    return [
        (words[start : start + length], hashes[start + offset], offset)
        for start, offset in enumerate(offsets)
    ]


def _fingerprint_document(
    text: bytes,
    window_lengths: Mapping[int, int],
    bit_filter: np.ndarray,
    config: WinnowingConfig,
) -> tuple[int, list[tuple]]:
    words = text.translate(WORD_BYTES).split()
    hashes, candidates = word_hashes(words), []
    for gram_words, length in window_lengths.items():
        gram_hashes = ngram_hashes(hashes, gram_words)
        positions = winnow(gram_hashes, length - gram_words + 1)
        candidates += _iter_fingerprint_contexts(
            words,
            gram_hashes,
            positions[_might_contain(bit_filter, gram_hashes[positions])],
            config,
        )
    return len(words), candidates


def _iter_fingerprint_contexts(
    words: list[bytes],
    gram_hashes: np.ndarray,
    positions: np.ndarray,
    config: WinnowingConfig,
) -> Iterator[tuple]:
    """Yield (fingerprint, position, context start, context words) for each selected position.

    The context covers every window that contains the fingerprint's k-gram.
    """
    window_words = config.window_words
    for fingerprint, position in zip(
        gram_hashes[positions].view(np.int64).tolist(), positions.tolist()
    ):
        context_start = max(position - window_words + config.gram_words, 0)
        yield fingerprint, position, context_start, words[
            context_start : position + window_words
        ]


def _build_bit_filter(fingerprints: DataFrame) -> np.ndarray:
    """Build a bitset of 64-bit blocks, setting the bit indexed by each fingerprint's low bits."""
    target_bits = FILTER_BITS_PER_FINGERPRINT * max(fingerprints.count(), 1)
    bit_filter = np.zeros(
        min(1 << (target_bits - 1).bit_length(), MAX_FILTER_BITS) // 64, np.int64
    )
    nonzero_blocks = (
        fingerprints.groupBy(
            shiftright("fingerprint", 6).bitwiseAND(len(bit_filter) - 1).alias("cell")
        )
        .agg(bit_or(expr("shiftleft(1L, int(fingerprint & 63))")).alias("bits"))
        .toArrow()
    )
    bit_filter[nonzero_blocks["cell"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    return bit_filter


def _might_contain(bit_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    signed = hashes.view(np.int64)
    return (
        (bit_filter[(signed >> 6) & (len(bit_filter) - 1)] >> (signed & 63)) & 1
    ).astype(bool)


def _common_prefix_length(column: str, other_column: str) -> Column:
    """Return the length in words of the common prefix of two space-separated text columns."""
    word_arrays = (
        split(col(name).cast("string"), " ") for name in (column, other_column)
    )
    matches = zip_with(
        *word_arrays, lambda left, right: left.eqNullSafe(right) & (left != "")
    )
    return (array_position(array_append(matches, False), False) - 1).cast("int")


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted, distinct positions into contiguous spans with exclusive ends."""
    next_positions = transform(positions, lambda position: position + 1)
    return zip_with(
        array_except(positions, next_positions),
        array_except(next_positions, positions),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
