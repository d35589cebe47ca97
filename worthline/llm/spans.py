"""Column helpers for arrays of text spans.

A span is a struct with a ``start`` and an exclusive ``end``, as zero-based code point offsets.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    array_prepend,
    concat,
    concat_ws,
    decode,
    encode,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from worthline.llm.columns import bind

UTF32_BOM = b"\x00\x00\xfe\xff"


def format_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Format the spans of the given ``kinds`` as comma-separated ``kind:start:end`` entries.

    Entries are sorted by start, then by the order of ``kinds``.
    """
    kind_order = array(*map(lit, kinds))
    entries = transform(
        F.filter(spans, lambda span: span["kind"].isin(*kinds)),
        lambda span: struct(
            span["start"].alias("start"),
            array_position(kind_order, span["kind"]).alias("place"),
            concat_ws(":", span["kind"], span["start"], span["end"]).alias("entry"),
        ),
    )
    return array_join(sort_array(entries)["entry"], ",")


def count_spans(spans: Column, kind: str) -> Column:
    """Count the spans of the given ``kind``."""
    return size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def redact(text: Column, starts: Column, ends: Column, placeholder: str) -> Column:
    """Replace each run of overlapping or adjacent spans in ``text`` with a single placeholder.

    With starts and ends sorted independently, the text to keep lies exactly between each end and
    the next start. It is sliced as fixed-width UTF-32, where seeking to an offset needs no scan,
    so the cost stays linear even with many spans.
    """

    def replace_spans(segments: Column) -> Column:
        def extract_segment(start: Column, index: Column) -> Column:
            length = segments["stops"][index] - start
            utf32_bytes = substring(segments["wide"], 4 * start + 1, 4 * length)
            is_first_or_last = (index == 0) | (index == size(segments["stops"]) - 1)
            # The decoder strips one leading byte order mark, so prepend one to keep the text's own.
            decoded = decode(concat(lit(UTF32_BOM), utf32_bytes), "UTF-32")
            return when((length > 0) | is_first_or_last, decoded)

        return array_join(transform(segments["begins"], extract_segment), placeholder)

    segments = struct(
        encode(text, "UTF-32").alias("wide"),
        array_prepend(sort_array(ends), 0).alias("begins"),
        array_append(sort_array(starts), F.length(text)).alias("stops"),
    )
    return when(size(starts) > 0, bind(segments, replace_spans)).otherwise(text)
