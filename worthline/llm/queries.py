"""Corpus reports as functions of ``(spark, data_dir)``.

A data directory holds the tables ``documents``, ``pages``, ``conversations``, ``benchmark``,
``labels``, ``captures`` and ``url_lists``, each as ``NAME.parquet``. Only the tables that a report
reads are required. Long values are returned as SHA-256 digests, so that runs are cheap to compare.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    crc32,
    isnull,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from worthline.llm import mixing, pii, quality, secret_scan, spelling
from worthline.llm.bpe import encode_documents
from worthline.llm.conversation_trie import PrefixTrie, conversation_paths, prefix_trie
from worthline.llm.decontamination import find_contamination
from worthline.llm.html_extraction import extract_main_text
from worthline.llm.id_lists import digest_id_lists
from worthline.llm.near_duplicates import near_duplicate_groups
from worthline.llm.spans import count_spans, format_spans
from worthline.llm.token_counts import count_tokens
from worthline.llm.tokenizer_files import tokenizer_path
from worthline.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity
from worthline.llm.url_filters import apply_url_rules
from worthline.operators.ordering import with_position
from worthline.sources.storage import new_scratch_folder

ENCODING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
SOURCE_WEIGHTS = [3, 1, 2]


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credentials, with counts of at-risk secrets and public examples."""
    findings = secret_scan.scan_secrets(read_table(spark, data_dir)).findings

    def count_verdicts(*verdicts: str) -> Column:
        return size(F.filter("spans.verdict", lambda v: v.isin(*verdicts))).cast("long")

    return findings.select(
        "doc_id",
        *_span_summary_columns(secret_scan.BASE_KINDS, secret_scan.KINDS),
        count_verdicts(*secret_scan.AT_RISK_VERDICTS).alias("n_at_risk"),
        count_verdicts("example").alias("n_examples"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (5-word shingles, Jaccard similarity >= 80%)."""
    return near_duplicate_groups(read_table(spark, data_dir))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in characters."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each row of ``captures`` against the ``url_lists`` rules in effect at fetch time."""
    captures, url_lists = (
        read_table(spark, data_dir, name) for name in ("captures", "url_lists")
    )
    return apply_url_rules(captures, url_lists)


def is_held_out() -> Column:
    """Return a predicate that selects the third of ``doc_id`` values held out for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the ``labels`` table, excluding the holdout set."""
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity(read_table(spark, data_dir), train_labels)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score and whether it is in the holdout set."""
    scored = toxicity_model(spark, data_dir).score(read_table(spark, data_dir))
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "n_clauses",
    )


def _materialize_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.write_quality_metrics(
        read_table(spark, data_dir), new_scratch_folder(spark, "ledger")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main metrics and its results under the minimal and prose policies."""
    return quality.apply_policy(
        _materialize_quality_metrics(spark, data_dir), quality.PROSE_POLICY
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.MINIMAL_POLICY.keeps()).alias("base_failed"),
        "kept",
        "failures",
        "policy",
    )


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each policy and rule, count the documents and words removed by that rule alone."""
    return quality.rule_ablations(_materialize_quality_metrics(spark, data_dir))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count and digests of its token IDs and decoded text."""
    docs = read_table(spark, data_dir)
    encoded = encode_documents(docs, tokenizer_path(ENCODING_TOKENIZER), decode=True)
    return encoded.select("doc_id", *token_summary())


def token_summary() -> list[Column]:
    """Return columns for the token count and the digests of ``token_ids`` and ``decoded``."""
    serialized_ids = concat_ws(" ", col("token_ids").cast("array<string>"))
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, starting from an empty cache."""
    docs = read_table(spark, data_dir)
    cache_dir = new_scratch_folder(spark, "token-counts")
    return count_tokens(docs, tokenizer_path(COUNTING_TOKENIZER), cache_dir).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    docs = read_table(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    overlaps = find_contamination(docs, benchmark)
    serialized_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(serialized_ids, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the PII spans in each document."""
    findings = pii.find_personal_data(read_table(spark, data_dir))
    return findings.select("doc_id", *_span_summary_columns(pii.BASE_KINDS, pii.KINDS))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map words with at least six letters and five occurrences to their canonical spellings."""
    words = spelling.extract_words(read_table(spark, data_dir))
    return spelling.group_spellings(spelling.build_vocabulary(words))


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each distinct conversation prefix and the number of words saved by sharing it."""
    paths = conversation_paths(read_table(spark, data_dir, "conversations"))
    return trie_summary(prefix_trie(paths))


def trie_summary(trie: PrefixTrie) -> DataFrame:
    """Return the trie's nodes, each with a digest of the IDs of conversations that end there."""
    nonterminal = trie.nodes.filter(isnull("ending")).withColumn(
        "sha256", sha2(lit(""), 256)
    )
    terminal = trie.nodes.join(
        digest_id_lists(trie.ends, "ending", "conv_id"), "ending"
    )
    return (
        nonterminal.unionByName(terminal)
        .withColumnRenamed("sha256", "ends_sha256")
        .drop("ending")
    )


def build_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document in a 1.5-epoch mix, with at most two copies of each.

    Sources are sorted by name, nulls last, and assigned the repeating weights 3, 1, 2.
    """
    doc_sizes = mixing.measure_documents(read_table(spark, data_dir))
    sources = with_position(
        doc_sizes.select("source").distinct(), [asc_nulls_last("source")]
    )
    weight = lit(SOURCE_WEIGHTS)[(col("position") % len(SOURCE_WEIGHTS)).cast("int")]
    mix = mixing.sample_mix(doc_sizes, sources.withColumn("weight", weight))
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mix.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def _span_summary_columns(
    base_kinds: Sequence[str], kinds: Sequence[str]
) -> list[Column]:
    """Return columns for a count per base kind, a digest of base spans, and all spans as text."""
    spans = col("spans")
    return [
        *(count_spans(spans, kind).alias(f"n_{kind}") for kind in base_kinds),
        sha2(format_spans(spans, base_kinds), 256).alias("base_sha256"),
        format_spans(spans, kinds).alias("spans"),
    ]
