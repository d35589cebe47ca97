"""Rule-based quality filtering using per-document metrics and a failure bitmask.

Texts are scanned once to compute their metrics and set one bit for each failed rule. Policies are
masks over those bits, so evaluating a new policy or the impact of a rule requires only the metrics
table.
"""

import operator
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_or,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from worthline.llm.columns import as_string, map_texts, text_or_empty

REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"
UPPERCASE_LETTERS = string.ascii_uppercase.encode()
LOWERCASE_LETTERS = string.ascii_lowercase.encode()
NON_LETTERS = (string.digits + string.punctuation).encode()
BULLETS = tuple(mark.encode() for mark in ("- ", "* ", "•"))
ELLIPSES = tuple(mark.encode() for mark in ("...", "…"))


class QualityMetrics(NamedTuple):
    """Inputs to the quality rules. Words are split on ASCII whitespace; blank lines are ignored."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_bullet_lines: int
    n_cut_lines: int
    n_lettered_words: int
    n_echo_words: int
    n_capitals: int
    n_small_letters: int
    n_damaged_chars: int


# Failure conditions. A rule's position determines its bit, so append new rules at the end.
RULES = {
    "too_short": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "symbol_heavy": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "few_letters": "100 * n_lettered_words < 60 * n_words",
    "stuttering": "100 * n_echo_words > 30 * n_words",
    "shouting": "n_capitals > 2 * n_small_letters",
    "bullet_list": "n_lines >= 5 AND 100 * n_bullet_lines > 90 * n_lines",
    "cut_lines": "n_cut_lines >= 3 AND 100 * n_cut_lines > 30 * n_lines",
    "damaged_encoding": "100 * n_damaged_chars > word_chars",
}
RULE_BITS = {rule: 1 << index for index, rule in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass."""

    version: str
    rules: tuple[str, ...]

    def __post_init__(self):
        if unknown := set(self.rules) - set(RULES):
            raise ValueError(f"Unknown rules: {sorted(unknown)}")

    def violations(self) -> Column:
        """Return the ``failures`` bitmask restricted to this policy's rules."""
        return col("failures").bitwiseAND(
            sum(RULE_BITS[rule] for rule in set(self.rules))
        )

    def keeps(self) -> Column:
        """Return a predicate that is true for rows that pass this policy."""
        return self.violations() == 0


MINIMAL_POLICY = Policy("minimal-1", ("too_short", "repeated_passages"))
PROSE_POLICY = Policy(
    "prose-1",
    (
        *MINIMAL_POLICY.rules,
        "symbol_heavy",
        "odd_word_length",
        "few_letters",
        "stuttering",
        "shouting",
        "damaged_encoding",
    ),
)
STRICT_POLICY = Policy(
    "strict-1", (*PROSE_POLICY.rules, "repeated_lines", "bullet_list", "cut_lines")
)
POLICIES = (MINIMAL_POLICY, PROSE_POLICY, STRICT_POLICY)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``QualityMetrics`` fields and ``failures`` bitmask.

    Null or empty text has all-zero metrics and fails only ``too_short``. Long text is processed
    without truncation.
    """
    schema = ", ".join(f"{name} long" for name in QualityMetrics._fields)
    failure_bits = (
        expr(RULES[rule]).cast("long") * bit for rule, bit in RULE_BITS.items()
    )
    return (
        docs.select(
            "doc_id", map_texts(text_or_empty(), measure, schema).alias("measured")
        )
        .select("doc_id", "measured.*")
        .withColumn(
            "failures", reduce(lambda mask, bit: mask.bitwiseOR(bit), failure_bits)
        )
    )


def write_quality_metrics(docs: DataFrame, path: str) -> DataFrame:
    """Write the quality metrics of ``docs`` to a new Parquet path and read them back."""
    metrics = compute_quality_metrics(docs)
    metrics.write.parquet(path)
    return docs.sparkSession.read.schema(metrics.schema).parquet(path)


def apply_policy(metrics: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Add the ``policy`` version, a ``kept`` flag and the ``failed_rules`` to each row."""
    failed_rules = [
        when(_fails_rule(lit(RULE_BITS[rule])), rule) for rule in policy.rules
    ]
    return metrics.withColumns(
        {
            "policy": lit(policy.version),
            "kept": policy.keeps(),
            "failed_rules": array_compact(array(*failed_rules).cast("array<string>")),
        }
    )


def rule_ablations(
    metrics: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Report the effect of removing each rule from each policy, one rule at a time.

    Returns one row per ``policy`` and ``rule``, counting the documents that pass the policy
    (``n_kept``), fail the rule (``n_failing``), and fail only that rule of the policy
    (``n_regained``, with their word count in ``words_regained``). ``fails_with`` is the bitmask of
    all rules that ever fail together with it. The metrics are pre-aggregated to one row per failure
    bitmask. Empty input produces no rows.
    """
    policy_rules = [
        struct(
            lit(policy.version).alias("policy"),
            lit(rule).alias("rule"),
            lit(RULE_BITS[rule]).alias("bit"),
            policy.violations().alias("violations"),
        )
        for policy in policies
        for rule in policy.rules
    ]
    fails_rule = _fails_rule(col("bit"))
    is_sole_failure = col("violations") == col("bit")

    def value_or_zero(condition: Column, col_name: str) -> Column:
        return when(condition, col(col_name)).otherwise(0)

    return (
        metrics.groupBy("failures")
        .agg(count("*").alias("n_docs"), F.sum("n_words").alias("n_words"))
        .select("*", inline(array(*policy_rules)))
        .groupBy("policy", "rule")
        .agg(
            F.sum(value_or_zero(col("violations") == 0, "n_docs")).alias("n_kept"),
            F.sum(value_or_zero(fails_rule, "n_docs")).alias("n_failing"),
            F.sum(value_or_zero(is_sole_failure, "n_docs")).alias("n_regained"),
            F.sum(value_or_zero(is_sole_failure, "n_words")).alias("words_regained"),
            bit_or(value_or_zero(fails_rule, "failures")).alias("fails_with"),
        )
    )


def _fails_rule(bit: Column) -> Column:
    return col("failures").bitwiseAND(bit) != 0


def measure(text: bytes) -> QualityMetrics:
    """Compute the quality metrics of a single UTF-8 text."""
    words, decoded = text.split(), as_string(text)
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]

    def count_chars(charset: bytes) -> int:
        return len(text) - len(text.translate(None, charset))

    return QualityMetrics(
        n_words=len(words),
        word_chars=len(decoded) - count_chars(string.whitespace.encode()),
        n_symbols=count_chars(SYMBOLS),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(words),
        n_lines=len(lines),
        n_bullet_lines=sum(line.lstrip().startswith(BULLETS) for line in lines),
        n_cut_lines=sum(line.rstrip().endswith(ELLIPSES) for line in lines),
        n_lettered_words=len(text.translate(None, NON_LETTERS).split()),
        n_echo_words=sum(map(operator.eq, words, words[1:])),
        n_capitals=count_chars(UPPERCASE_LETTERS),
        n_small_letters=count_chars(LOWERCASE_LETTERS),
        n_damaged_chars=decoded.count("\ufffd"),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by any repeated n-gram, including its first occurrence."""
    ngrams = list(zip(*(words[offset:] for offset in range(REPEAT_WINDOW))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return REPEAT_WINDOW + sum(min(b - a, REPEAT_WINDOW) for a, b in pairwise(starts))
