"""Find spelling variants (words at edit distance 1) using a sorted permuterm index.

Each word gets a terminator and is rotated so that each of its letters comes last in turn: with the
``a`` last, ``grape$`` is ``pe$gra``. Rotations made of the prefix ``pe$gr`` plus one letter are
substitutions of the ``a``, and ``pe$gr`` itself is its deletion. A single sort therefore groups all
neighbours for an edit position, and no group is larger than the alphabet size plus one.

A window over each group gives every member its neighbour count and most frequent neighbour. No
pairs are generated, and the cost scales with the characters in the vocabulary, not the corpus.
"""

import hashlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    desc,
    explode,
    inline,
    isnotnull,
    least,
    left,
    length,
    lit,
    nth_value,
    regexp_extract_all,
    right,
    sequence,
    struct,
    substr,
    transform,
    translate,
    when,
    zeroifnull,
)

from worthline.llm.columns import as_string, map_texts, text_or_empty
from worthline.llm.components import connected_components, with_roots
from worthline.llm.tables import workspace
from worthline.operators.ordering import with_position
from worthline.sources.storage import pin

LETTERS = r"A-Za-zÀ-ÿ"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIN_LENGTH = 6
MIN_COUNT = 5
MIN_RATIO = 5

TERMINATOR = "\x00"
# Prefixes and suffixes longer than this are hashed to avoid quadratic cost on very long words.
# The digest is longer than this limit, so it cannot collide with an unhashed prefix or suffix.
MAX_SHORT_WORD_LENGTH = 31


def extract_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return ``doc_id`` and ``word`` per maximal run of ``min_length`` or more Latin-1 letters.

    Only A-Z are lower-cased. Null or empty texts produce no rows, long texts are not truncated,
    and duplicate input rows are not deduplicated.
    """
    lowered = translate(text_or_empty(), UPPER_CASE, UPPER_CASE.lower())
    pattern = lit(f"(?<![{LETTERS}])[{LETTERS}]{{{min_length},}}+")
    return docs.select(
        "doc_id", explode(regexp_extract_all(lowered, pattern, 0)).alias("word")
    )


def build_vocabulary(
    words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return each ``word`` that meets ``min_length`` and ``min_count``, with its count ``n``."""
    long_words = words.filter(length("word") >= min_length)
    return (
        long_words.groupBy("word")
        .agg(count("*").alias("n"))
        .filter(col("n") >= min_count)
    )


def group_spellings(word_counts: DataFrame, min_ratio: float = MIN_RATIO) -> DataFrame:
    """Map each ``word`` in a vocabulary with counts ``n`` to its canonical spelling.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point.
    ``n_near`` is a word's neighbour count. ``form`` is its most frequent neighbour (lowest in code
    point order on ties), provided that neighbour's count ``form_n`` is at least ``min_ratio`` times
    the word's own. ``root`` is the word reached by following ``form`` links transitively.

    Counts of duplicate words are summed. Null or empty words, and words with a null or non-positive
    count, are dropped. Words must not contain the terminator, U+0000. Extra columns are ignored,
    and empty input returns no rows.
    """
    if min_ratio <= 1:
        raise ValueError(
            "min_ratio must be above 1, or two words could be each other's form."
        )
    totals = (
        word_counts.filter(col("word") != "").groupBy("word").agg(F.sum("n").alias("n"))
    )
    with workspace(word_counts.sparkSession) as store:
        # Assign ids by descending frequency, so the most frequent neighbour has the lowest id.
        ranked = with_position(store(totals.filter(col("n") > 0)), [desc("n"), "word"])
        words = store(ranked.select(col("position").alias("node"), "word", "n"))
        neighbours = store(_find_nearest_neighbours(_generate_rotations(words)))
        candidates = neighbours.join(words.select("node", "n"), "node").join(
            words.toDF("nearest", "form", "form_n"), "nearest"
        )
        forms = store(candidates.filter(col("form_n") >= min_ratio * col("n")))
        roots = connected_components(
            forms.select("node", col("nearest").alias("root")), store
        )
        return pin(
            with_roots(words, roots)
            .join(neighbours.select("node", "n_near"), "node", "left")
            .join(forms.select("node", "form", "form_n"), "node", "left")
            .join(words.selectExpr("node AS root", "word AS root_word"), "root")
            .select(
                "word",
                "form",
                col("root_word").alias("root"),
                "n",
                zeroifnull("n_near").alias("n_near"),
                "form_n",
            )
        )


def _generate_rotations(words: DataFrame) -> DataFrame:
    """Generate every rotation of each word under its two ``prefix`` grouping keys.

    One key is the full rotation (``is_whole``), and the other omits its last letter. ``repeats``
    flags a last letter that equals the one before it, in which case deleting either gives the same
    word.
    """
    word = col("word")
    is_long = length("word") > MAX_SHORT_WORD_LENGTH

    def split_at(pos: Column) -> Column:
        head = left(word, pos)
        tail = substr(word, pos + 1)
        return struct(
            head.alias("head"),
            tail.alias("tail"),
            when(tail != "", substr(word, pos + 2)).alias("rest"),
            (right(head, lit(1)) == left(tail, lit(1))).alias("repeats"),
        )

    short_word_splits = transform(sequence(lit(0), length(word)), split_at)
    split_type = "array<struct<head string, tail string, rest string, repeats boolean>>"
    splits = words.filter(~is_long).select("node", inline(short_word_splits))
    splits = splits.union(
        words.filter(is_long).select(
            "node", inline(map_texts(word, _split_long_word, split_type))
        )
    )

    def build_entry(suffix_col: str, is_whole: bool) -> Column:
        prefix = concat(suffix_col, lit(TERMINATOR), "head")
        return struct(prefix.alias("prefix"), lit(is_whole).alias("is_whole"))

    entries = inline(array(build_entry("tail", True), build_entry("rest", False)))
    return splits.select("node", "repeats", entries).filter(isnotnull("prefix"))


def _split_long_word(content: bytes) -> list[tuple]:
    """Return ``(head, tail, rest, repeats)`` for each split position, hashing long substrings."""
    word = as_string(content)

    def hash_long_prefixes(letters: str) -> Iterator[str]:
        hasher = hashlib.blake2b(
            letters[:MAX_SHORT_WORD_LENGTH].encode(), digest_size=16
        )
        for letter in letters[MAX_SHORT_WORD_LENGTH:]:
            hasher.update(letter.encode())
            yield hasher.hexdigest()

    lengths = range(min(len(word), MAX_SHORT_WORD_LENGTH) + 1)
    heads = [*(word[:n] for n in lengths), *hash_long_prefixes(word)]
    tails = [
        *(word[len(word) - n :] for n in lengths),
        *hash_long_prefixes(word[::-1]),
    ][::-1]
    repeats = [False, *map(str.__eq__, word, word[1:]), False]
    return list(zip(heads, tails, [*tails[1:], None], repeats))


def _find_nearest_neighbours(rotations: DataFrame) -> DataFrame:
    """Return the neighbour count and lowest neighbour id for each ``node`` with neighbours."""
    node, is_whole = col("node"), col("is_whole")
    window = Window.partitionBy("prefix").orderBy("is_whole", "node")
    window = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    longer_node = when(~is_whole, node)
    first, second = (nth_value(longer_node, offset).over(window) for offset in (1, 2))
    shorter_node = F.min(when(is_whole, node)).over(window)
    # Count a deletion from a run of identical letters only once, at the first letter.
    is_deletion = ~is_whole & ~col("repeats")
    n_neighbours = when(is_whole, count(when(is_deletion, 1)).over(window)).otherwise(
        count(longer_node).over(window)
        - 1
        + (is_deletion & isnotnull(shorter_node)).cast("long")
    )
    nearest = when(is_whole, first).otherwise(
        least(shorter_node, when(first == node, second).otherwise(first))
    )
    return (
        rotations.repartitionByRange("prefix")
        .select("node", n_neighbours.alias("n_near"), nearest.alias("nearest"))
        .filter(isnotnull("nearest"))
        .groupBy("node")
        .agg(F.sum("n_near").alias("n_near"), F.min("nearest").alias("nearest"))
    )
