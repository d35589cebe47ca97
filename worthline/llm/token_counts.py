"""Count tokens with a persistent cache, so that no text is tokenized twice.

The cache is an append-only Parquet table of ``digest`` and ``n_tokens``, partitioned by a digest of
the tokenizer file and its library version. An interrupted run leaves no partial files, and
duplicate cache entries are harmless.
"""

import hashlib
from collections.abc import Callable
from importlib.metadata import version

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, make_valid_utf8, octet_length
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from worthline.llm.columns import as_string, sha256_digest, map_texts, text_or_empty
from worthline.llm.memo import Memo, kept
from worthline.llm.tables import is_broadcastable
from worthline.llm.tokenizer_files import (
    TokenizerFile,
    UnsupportedTokenizerError,
    PreTokenizer,
    byte_symbols,
)
from worthline.operators.joins import salted_join
from worthline.sources.storage import is_write_complete, pin

CACHE_SCHEMA = "digest binary, n_tokens long"
LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    cache_path: str,
    normalise: Callable[[Column], Column] = make_valid_utf8,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``was_cached`` for each document.

    New counts are appended to the cache eagerly. ``normalise`` is applied before tokenizing and
    computing the cache key. The default only repairs invalid UTF-8, since most tokenizers are
    sensitive to case and whitespace. Null texts are treated as empty. No special tokens are added
    and nothing is truncated. Duplicate texts are tokenized once.
    """
    spark = docs.sparkSession
    file = TokenizerFile.read(tokenizer_path)
    partition_path = f"{cache_path}/tokenizer={tokenizer_version(file)}"
    content = normalise(text_or_empty())
    texts = docs.select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        sha256_digest(content).alias("digest"),
        content.alias("content"),
    )
    doc_digests = pin(texts.drop("content"))
    lookups = pin(
        doc_digests.select("digest")
        .distinct()
        .join(_read_cache(spark, partition_path), "digest", "left")
        .groupBy("digest")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
    counts = lookups.filter(col("n_tokens").isNotNull()).withColumn(
        "was_cached", lit(True)
    )
    misses = lookups.filter(col("n_tokens").isNull()).select("digest")
    if not misses.isEmpty():
        n_tokens = map_texts(
            col("content"),
            lambda text: kept(_make_token_counter, file)(as_string(text)),
            "long",
        )
        new_counts = pin(
            _get_uncached_texts(misses, texts).select(
                "digest", n_tokens.alias("n_tokens")
            )
        )
        new_counts.write.mode("append").parquet(partition_path)
        counts = counts.unionByName(new_counts.withColumn("was_cached", lit(False)))
    joined = salted_join(doc_digests, counts, ["digest"])
    return joined.select("doc_id", "n_bytes", "n_tokens", "was_cached")


def tokenizer_version(file: TokenizerFile) -> str:
    """Return the cache partition key: a hash of the tokenizer file, library and library version."""
    library = LIBRARIES[file.suffix]
    return hashlib.sha256(
        f"{file.digest} {library} {version(library)}".encode()
    ).hexdigest()


def _read_cache(spark: SparkSession, folder: str) -> DataFrame:
    paths = [folder] if is_write_complete(spark, folder) else []
    return spark.read.schema(CACHE_SCHEMA).parquet(*paths)


def _get_uncached_texts(misses: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one text per digest missing from the cache.

    A small set of misses is broadcast to filter the scan. A large one takes a single shuffle.
    """
    texts = texts.select("digest", "content")
    if is_broadcastable(misses):
        return texts.join(broadcast(misses), "digest", "left_semi").dropDuplicates(
            ["digest"]
        )
    return texts.dropDuplicates(["digest"]).join(
        misses.hint("merge"), "digest", "left_semi"
    )


def _make_token_counter(file: TokenizerFile) -> Callable[[str], int]:
    """Build a token-counting function, memoized per word where that gives the same result."""
    if file.suffix == ".model":
        processor = SentencePieceProcessor(model_proto=file.content)
        return lambda text: len(processor.encode(text))

    tokenizer = Tokenizer.from_buffer(file.content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    try:
        pre_tokenizer = PreTokenizer(file)
    except UnsupportedTokenizerError:
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False))
    tokenize = tokenizer.model.tokenize
    added_tokens = pre_tokenizer.added_tokens
    counts = Memo(
        lambda word: 1 if word in added_tokens else len(tokenize(byte_symbols(word)))
    )
    return lambda text: sum(map(counts.__getitem__, pre_tokenizer.words(text)))
