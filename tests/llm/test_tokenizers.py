import json
import random

import pytest
from pyspark.sql.functions import lower
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, column, make_documents, make_fuzz_texts
from worthline.llm import queries, token_counts
from worthline.llm.bpe import PrefixEncoder, decode_documents, encode_documents
from worthline.llm.token_counts import count_tokens
from worthline.llm.tokenizer_files import (
    TokenizerFile,
    PreTokenizer,
    byte_symbols,
    tokenizer_path,
)
from worthline.sources.tables import create_small_dataframe

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"
FUZZ_FRAGMENTS = [*"  \n\t\r\x1c\x85\xa0\u2003\u200b\u180e\u3000"]
FUZZ_FRAGMENTS += [*"aaeE'!1٣²İΣßǅ中😀\u0301\ue000", "'s", "'LL"]
FUZZ_FRAGMENTS += [
    "the",
    "ing",
    "</w>",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
]


def make_stress_texts():
    rng = random.Random(0)
    code_points = [chr(n) for n in range(0x20000) if not 0xD800 <= n < 0xE000]
    random_texts = ["".join(rng.choices(code_points, k=50)) for _ in range(200)]
    return [
        *EDGE_CASE_TEXTS,
        "a" * 30_001,
        "! " * 600_000,
        *random_texts,
        *make_fuzz_texts(FUZZ_FRAGMENTS, 3000, 30),
    ]


def reference_round_trip(name, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    ids = [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    return ids, [
        tokenizer.decode(token_ids, skip_special_tokens=False) for token_ids in ids
    ]


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_ids_decoded_text_and_counts_match_reference_tokenizer(spark, tmp_path, name):
    texts = make_stress_texts()
    docs, (ids, decoded) = make_documents(spark, texts).coalesce(
        2
    ), reference_round_trip(name, texts)
    rows = sorted(encode_documents(docs, tokenizer_path(name), decode=True).collect())
    assert [row.token_ids for row in rows] == ids
    assert [row.decoded for row in rows] == decoded
    counts = count_tokens(docs, tokenizer_path(name), str(tmp_path))
    assert column(counts, "n_tokens") == list(map(len, ids))


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_pre_tokenizer_matches_reference_across_code_points(name):
    pre_tokenizer = PreTokenizer(TokenizerFile.read(tokenizer_path(name)))
    reference = Tokenizer.from_file(tokenizer_path(name))
    normalize = reference.normalizer.normalize_str if reference.normalizer else str
    for code_point in [
        *range(0xD800),
        *range(0xE000, 0x10000),
        *range(0x1F000, 0x1FB00),
    ]:
        text = "a{0} {0}1{0}!{0}\u0323".format(chr(code_point))
        expected = [
            word
            for word, _ in reference.pre_tokenizer.pre_tokenize_str(normalize(text))
        ]
        assert list(map(byte_symbols, pre_tokenizer.words(text))) == expected, hex(
            code_point
        )


def test_byte_level_decoding_round_trips_and_skips_unknown_ids(spark):
    path = tokenizer_path(BYTE_BPE)
    encoded_df = encode_documents(
        make_documents(spark, EDGE_CASE_TEXTS).coalesce(1), path
    )
    assert column(decode_documents(encoded_df, path), "decoded") == [
        t or "" for t in EDGE_CASE_TEXTS
    ]
    rows = [(0, None), (1, [None, -1, 64, 10**6]), (2, [50256])]
    edge_case_df = create_small_dataframe(
        spark, rows, "doc_id int, token_ids array<int>"
    ).coalesce(1)
    assert column(decode_documents(edge_case_df, path), "decoded") == [
        "",
        "a",
        "<|endoftext|>",
    ]


def test_prefix_encoder_matches_reference_bpe_on_random_vocabularies():
    rng = random.Random(0)
    for _ in range(200):
        tokens, merges = ["a", "b"], []
        while len(tokens) < 14:
            pair = tuple(rng.choices(tokens, k=2))
            if "".join(pair) not in tokens and len("".join(pair)) < 6:
                tokens.append("".join(pair))
                merges.append(pair)
        vocabulary = {
            token: token_id for token_id, token in enumerate(rng.sample(tokens, 14))
        }
        encoder = PrefixEncoder({"vocab": vocabulary, "merges": merges})
        reference_bpe = models.BPE(vocabulary, merges)
        for word in make_fuzz_texts("ab", 40, 25, rng.random()):
            assert encoder.encode(word) == [
                token.id for token in reference_bpe.tokenize(word)
            ]


def test_other_tokenizers_count_full_text_but_reject_encoding(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "two\nlines"]
    docs = make_documents(spark, texts).coalesce(1)
    config = json.loads(Tokenizer.from_file(tokenizer_path(BYTE_BPE)).to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "spaced.json").write_text(json.dumps(config))
    prefix_space_tokenizer = Tokenizer.from_str(json.dumps(config))
    sentencepiece_tokenizer = SentencePieceProcessor(
        model_file=tokenizer_path(PIECE_BPE)
    )
    tokenizers_by_path = {
        tmp_path / "spaced.json": prefix_space_tokenizer,
        tokenizer_path(PIECE_BPE): sentencepiece_tokenizer,
    }
    for path, tokenizer in tokenizers_by_path.items():
        counts = count_tokens(docs, path, str(tmp_path / "cache"))
        assert column(counts, "n_tokens") == [
            len(tokenizer.encode(text or "")) for text in texts
        ]
        with pytest.raises(ValueError, match="not a plain byte-level BPE"):
            encode_documents(docs, path)


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, tmp_path, monkeypatch, either_join
):
    def count_and_inspect_cache(texts, name=BYTE_BPE, **options):
        counts = count_tokens(
            make_documents(spark, texts), tokenizer_path(name), str(tmp_path), **options
        )
        return column(counts, "was_cached"), spark.read.parquet(str(tmp_path)).count()

    assert count_and_inspect_cache(["a b", "a b", None, ""]) == ([False] * 4, 2)
    assert count_and_inspect_cache(["a b", "A b", ""]) == ([True, False, True], 3)
    assert count_and_inspect_cache(["a b"], WORD_BPE) == ([False], 4)
    monkeypatch.delattr(token_counts, "map_texts")
    assert count_and_inspect_cache(["A B", None], normalise=lower) == ([True, True], 4)


def test_duplicate_cache_entries_do_not_duplicate_output_rows(spark, tmp_path):
    args = (make_documents(spark, ["a b"]), tokenizer_path(BYTE_BPE), str(tmp_path))
    count_tokens(*args)
    (cache_dir,) = map(str, tmp_path.iterdir())
    spark.read.parquet(cache_dir).write.parquet(cache_dir, mode="append")
    assert count_tokens(*args).collect() == [(0, 3, 2, True)]


def test_reports_match_reference_tokenizer(spark, small_data, corpus):
    expected_digests = [
        (len(ids), plain.sha256(" ".join(map(str, ids))), plain.sha256(decoded))
        for ids, decoded in zip(*reference_round_trip(WORD_BPE, corpus))
    ]
    rows = queries.bpe_round_trip(spark, small_data).collect()
    assert [row[1:] for row in sorted(rows)] == expected_digests
    expected_sizes = [
        (len(text.encode()), len(ids), len(ids) > 512)
        for text, ids in zip(corpus, reference_round_trip(BYTE_BPE, corpus)[0])
    ]
    assert [
        row[1:] for row in sorted(queries.token_counts(spark, small_data).collect())
    ] == expected_sizes
