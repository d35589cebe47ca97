"""CLI tests. All texts, addresses and credentials are synthetic."""

from itertools import count

import pytest

from tests.helpers import parse_ts, collect_by_key, write_parquet
from worthline.llm import cli
from worthline.llm.queries import COUNTING_TOKENIZER
from worthline.llm.tokenizer_files import tokenizer_path

PROSE = "The river rose overnight and flooded the lower fields, the road and two of the farms."
PAGES = [
    f"<nav>Home</nav><p>{PROSE}",
    f"<p>{PROSE} Again.",
    "<p>You are an idiot and I will hurt you.",
    "<p>The quiz asks which planet is closest to the sun.",
    "<p>Write to ann@mail.test with token=q7Hk29vLp0",
    None,
]


@pytest.fixture
def table(tmp_path):
    def write_table(name, rows, ddl):
        write_parquet(tmp_path / name, rows, ddl)
        return str(tmp_path / name)

    return write_table


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide a function that runs a CLI command on an input path and returns the output path."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    output_paths = (str(tmp_path / f"output-{index}") for index in count())

    def run_command(command, input_path, *options):
        output_path = next(output_paths)
        cli.main([command, input_path, output_path, *options])
        return output_path

    return run_command


def test_chained_commands_clean_encode_and_decode_html_pages(spark, table, run):
    benchmark_path = table(
        "items", [("a", "Which planet is closest?")], "item_id string, text string"
    )
    tokenizer_args = ("--tokenizer", tokenizer_path(COUNTING_TOKENIZER))
    rows = [(doc_id, "site", page) for doc_id, page in enumerate(PAGES)]
    path = table("pages", rows, "doc_id long, source string, html string")
    for command, *options in [
        ["extract"],
        ["drop-toxic"],
        ["deduplicate"],
        ["decontaminate", "--benchmark", benchmark_path],
        ["redact-secrets"],
        ["redact-personal-data"],
        ["encode", *tokenizer_args],
        ["decode", *tokenizer_args],
    ]:
        path = run(command, path, *options)
    assert dict(spark.read.parquet(path).select("doc_id", "decoded").collect()) == {
        0: PROSE,
        4: "Write to <PII> with token=<SECRET>",
        5: "",
    }


def test_measure_quality_and_count_tokens_commands(spark, table, run, tmp_path):
    docs_path = table("docs", [(1, PROSE), (2, None)], "doc_id long, text string")
    quality_df = spark.read.parquet(run("measure-quality", docs_path))
    assert dict(quality_df.select("doc_id", "kept").collect()) == {1: True, 2: False}
    options = (
        "--tokenizer",
        tokenizer_path(COUNTING_TOKENIZER),
        "--cache",
        str(tmp_path / "cache"),
    )
    for was_cached in (False, True):
        counts = collect_by_key(
            spark.read.parquet(run("count-tokens", docs_path, *options)), "doc_id"
        )
        assert (counts[1].was_cached, counts[2].n_tokens) == (was_cached, 0)


def test_url_rules_are_applied_as_of_fetch_time(spark, table, run):
    rule = ("spam", "block", "shop.test", "add", parse_ts("2024-02-01"))
    rule_fields = "list_name string, verdict string, pattern string, action string"
    rules_path = table("lists", [rule], f"{rule_fields}, effective_at timestamp_ntz")
    rows = [
        ("https://shop.test/a", parse_ts(day)) for day in ("2024-01-01", "2024-03-01")
    ]
    captures_path = table("captures", rows, "url string, fetched_at timestamp_ntz")
    result = spark.read.parquet(run("judge-urls", captures_path, "--lists", rules_path))
    assert [row.blocked for row in result.orderBy("fetched_at").collect()] == [
        False,
        True,
    ]


def test_group_spellings_mix_and_share_prefixes_commands(spark, table, run):
    rows = [(1, "a", "rivers " * 5), (2, "b", "rivets and so on too")]
    docs_path = table("docs", rows, "doc_id long, source string, text string")
    spellings = spark.read.parquet(
        run("group-spellings", docs_path, "--min-count", "1")
    )
    assert dict(spellings.select("word", "root").collect()) == {
        "rivers": "rivers",
        "rivets": "rivers",
    }

    weights_path = table(
        "weights", [("a", 2.0), ("b", 1.0)], "source string, weight double"
    )
    mixed = spark.read.parquet(run("mix", docs_path, "--weights", weights_path))
    assert sorted(mixed.collect()) == [rows[0], *rows]

    rows = [
        (1, 0, "user", "Hello there"),
        (2, 0, "user", "Hello there"),
        (2, 1, "bot", "Hi"),
    ]
    turns_path = table(
        "turns", rows, "conv_id long, turn long, role string, text string"
    )
    nodes = spark.read.parquet(run("share-prefixes", turns_path)).select(
        "depth", "saved_tokens"
    )
    assert dict(nodes.collect()) == {0: 2, 1: 2, 2: 0}


def test_existing_output_is_not_overwritten(spark, table, run):
    docs_path = table("output-0", [(1, PROSE)], "doc_id long, text string")
    with pytest.raises(SystemExit):
        run("deduplicate", docs_path)
    assert spark.read.parquet(docs_path).first().text == PROSE
