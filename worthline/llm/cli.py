"""Run a single corpus operator from Parquet to Parquet. See ``python -m worthline.llm --help``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame

from worthline.llm import mixing, quality, spelling
from worthline.llm.bpe import decode_documents, encode_documents
from worthline.llm.conversation_trie import conversation_paths, prefix_trie
from worthline.llm.decontamination import WinnowingConfig, drop_contaminated
from worthline.llm.html_extraction import extract_main_text
from worthline.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from worthline.llm.pii import redact_personal_data
from worthline.llm.secret_scan import redact_secrets, scan_secrets
from worthline.llm.token_counts import count_tokens
from worthline.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity
from worthline.llm.url_filters import apply_url_rules
from worthline.session import build_session
from worthline.sources.storage import exists

Arguments = argparse.Namespace

OPTIONS = {
    "lists": {
        "required": True,
        "help": "the dated entries of the block and allow lists",
    },
    "labels": {"help": "doc_id and toxic; without them the built-in lexicon is used"},
    "threshold": {
        "type": float,
        "default": THRESHOLD,
        "help": "the lowest score that is dropped",
    },
    "percent": {
        "type": int,
        "default": SimilarityConfig.percent,
        "help": "the similarity that links",
    },
    "shingle_words": {"type": int, "default": SimilarityConfig.shingle_words},
    "benchmark": {"required": True, "help": "item_id and text of the test items"},
    "window_words": {"type": int, "default": WinnowingConfig.window_words},
    "repository": {"default": "source", "help": "the column that holds owner/name"},
    "tokenizer": {"required": True, "help": "the tokenizer's file"},
    "cache": {
        "required": True,
        "help": "the folder of stored counts, which new ones are added to",
    },
    "min_count": {
        "type": int,
        "default": spelling.MIN_COUNT,
        "help": "rarer words are left out",
    },
    "weights": {"required": True, "help": "source and weight of the sources to mix"},
    "epochs": {
        "type": float,
        "default": mixing.MixConfig.epochs,
        "help": "the mix over the corpus",
    },
    "max_copies": {"type": int, "default": mixing.MixConfig.max_copies},
    "seed": {"type": int, "default": mixing.MixConfig.seed},
}


def _classify_urls(captures: DataFrame, args: Arguments) -> DataFrame:
    """Classify each capture's URL using the block and allow lists in effect at fetch time."""
    return apply_url_rules(captures, captures.sparkSession.read.parquet(args.lists))


def _extract(pages: DataFrame, args: Arguments) -> DataFrame:
    """Replace each page's HTML with its extracted main text."""
    return extract_main_text(pages).drop("html")


def _measure_quality(docs: DataFrame, args: Arguments) -> DataFrame:
    """Report quality metrics, failed rules and the prose policy result for each document."""
    return quality.apply_policy(quality.compute_quality_metrics(docs))


def _drop_toxic(docs: DataFrame, args: Arguments) -> DataFrame:
    """Keep the documents that score below the toxicity threshold."""
    model = ToxicityModel()
    if args.labels:
        model = fit_toxicity(docs, docs.sparkSession.read.parquet(args.labels))
    return model.drop_toxic(docs, args.threshold)


def _deduplicate(docs: DataFrame, args: Arguments) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    return drop_near_duplicates(
        docs, SimilarityConfig(args.percent, args.shingle_words)
    )


def _decontaminate(docs: DataFrame, args: Arguments) -> DataFrame:
    """Drop documents that share a passage with a benchmark."""
    config = WinnowingConfig(
        args.window_words, min(args.window_words, WinnowingConfig.gram_words)
    )
    return drop_contaminated(
        docs, docs.sparkSession.read.parquet(args.benchmark), config
    )


def _redact_secrets(docs: DataFrame, args: Arguments) -> DataFrame:
    """Redact credentials that look live, leaving widely copied examples unchanged."""
    return redact_secrets(docs, scan_secrets(docs, args.repository))


def _redact_personal_data(docs: DataFrame, args: Arguments) -> DataFrame:
    """Redact email addresses, card numbers and other personal data."""
    return redact_personal_data(docs)


def _count_tokens(docs: DataFrame, args: Arguments) -> DataFrame:
    """Count each document's tokens, tokenizing only texts missing from the cache."""
    return count_tokens(docs, args.tokenizer, args.cache)


def _encode(docs: DataFrame, args: Arguments) -> DataFrame:
    """Replace each text with its token ids."""
    return encode_documents(docs, args.tokenizer).drop("text")


def _decode(rows: DataFrame, args: Arguments) -> DataFrame:
    """Replace token ids with the decoded text."""
    return decode_documents(rows, args.tokenizer).drop("token_ids")


def _group_spellings(docs: DataFrame, args: Arguments) -> DataFrame:
    """Map each word in the corpus vocabulary to its canonical spelling."""
    words = spelling.extract_words(docs)
    return spelling.group_spellings(
        spelling.build_vocabulary(words, min_count=args.min_count)
    )


def _summarize_shared_prefixes(turns: DataFrame, args: Arguments) -> DataFrame:
    """List distinct conversation prefixes and the number of words saved by sharing them."""
    return prefix_trie(conversation_paths(turns)).nodes.drop("ending")


def _mix(docs: DataFrame, args: Arguments) -> DataFrame:
    """Downsample and upsample documents so each source's share of words matches its weight."""
    config = mixing.MixConfig(args.epochs, args.max_copies, args.seed)
    weights = docs.sparkSession.read.parquet(args.weights)
    return mixing.apply_mix(
        docs, mixing.sample_mix(mixing.measure_documents(docs), weights, config)
    )


COMMANDS = {
    "judge-urls": (_classify_urls, ["lists"]),
    "extract": (_extract, []),
    "measure-quality": (_measure_quality, []),
    "drop-toxic": (_drop_toxic, ["labels", "threshold"]),
    "deduplicate": (_deduplicate, ["percent", "shingle_words"]),
    "decontaminate": (_decontaminate, ["benchmark", "window_words"]),
    "redact-secrets": (_redact_secrets, ["repository"]),
    "redact-personal-data": (_redact_personal_data, []),
    "count-tokens": (_count_tokens, ["tokenizer", "cache"]),
    "encode": (_encode, ["tokenizer"]),
    "decode": (_decode, ["tokenizer"]),
    "group-spellings": (_group_spellings, ["min_count"]),
    "share-prefixes": (_summarize_shared_prefixes, []),
    "mix": (_mix, ["weights", "epochs", "max_copies", "seed"]),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per operator."""
    parser = argparse.ArgumentParser(
        prog="worthline.llm", description="Prepare text corpora."
    )
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for name, (job, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("input", help="the Parquet table to read")
        subparser.add_argument("output", help="a new path for the result")
        for option in options:
            subparser.add_argument(f"--{option.replace('_', '-')}", **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, failing before any processing if the output path already exists."""
    parser = build_parser()
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    args.job(spark.read.parquet(args.input), args).write.parquet(args.output)
