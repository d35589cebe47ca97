"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Every stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory that
contains ``documents``, ``labels`` and ``benchmark``. All but the last preserve the schema of
``docs``. Null or empty texts pass through every stage and produce no tokens, null ids are
preserved, and empty input produces empty output. No stage truncates long texts.
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from worthline.llm.bpe import encode_documents
from worthline.llm.decontamination import drop_contaminated
from worthline.llm.near_duplicates import drop_near_duplicates
from worthline.llm.queries import (
    ENCODING_TOKENIZER,
    read_table,
    token_summary,
    toxicity_model,
)
from worthline.llm.secret_scan import redact_secrets, scan_secrets
from worthline.llm.tokenizer_files import tokenizer_path
from worthline.plans.stages import run_stage
from worthline.session import build_session
from worthline.sources.storage import fingerprint_files, new_scratch_folder

INPUT_TABLES = ("documents", "labels", "benchmark")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity model trained on the ``labels`` table."""
    return toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate group and deduplicate repeated rows."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact at-risk credentials and update ``n_chars`` for modified texts.

    ``n_chars`` and ``source`` are optional. Without ``source``, all documents are treated as one
    repository.
    """
    scan = scan_secrets(docs, "source" if "source" in docs.columns else lit(""))
    length_column = "n_chars" if "n_chars" in docs.columns else None
    return redact_secrets(docs, scan, length_column=length_column)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count, and digests of the ids and decoded text."""
    encoded = encode_documents(docs, tokenizer_path(ENCODING_TOKENIZER), decode=True)
    return encoded.select("doc_id", *token_summary(), "token_ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", remove_secrets),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run the stages in order, writing each output as Parquet for the next stage to read.

    Outputs go to a new scratch directory on shared storage by default. If ``folder`` is given, the
    run resumes from the first incomplete stage there, or restarts if an input file has changed.
    """

    def write_stage_output(stage: Callable, docs: DataFrame, path: str) -> None:
        stage(spark, docs, sf_dir).write.mode("overwrite").parquet(path)

    folder = folder or new_scratch_folder(spark, "corpus")
    version = fingerprint_files(
        spark, [f"{sf_dir}/{table}.parquet" for table in INPUT_TABLES]
    )
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        version = run_stage(
            spark,
            folder,
            name,
            version,
            partial(write_stage_output, stage, docs, path),
            [path],
        )
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument("folder", help="where the result of each stage goes")
    parser.add_argument("--master", help="leave it out under spark-submit")
    args = parser.parse_args()
    encoded = run(build_session(args.master), args.data, args.folder)
    encoded.agg(count("*").alias("documents"), F.sum("n_tokens").alias("tokens")).show()


if __name__ == "__main__":
    main()
