"""Byte-pair encoding (BPE) using dynamic programming over prefixes, plus decoding.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning that encoding their concatenation yields the same two tokens (Berglund and van der Merwe,
2023). Each prefix of a word therefore has a unique last token: the one that ends there and is
compatible with the last token of the preceding prefix. An Aho-Corasick automaton finds the tokens
ending at each position, and following back-pointers from the end of the word recovers its ids.
No merges are applied, and the running time is linear in the word length.
"""

import json
import math
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce

from worthline.llm.columns import (
    as_string,
    map_slices,
    text_or_empty,
    with_struct_fields,
)
from worthline.llm.memo import Memo, kept
from worthline.llm.tokenizer_files import (
    TokenizerFile,
    PreTokenizer,
    byte_symbols,
    require_tokenizer_feature,
)
from worthline.shipping import ship_package

# Maps a word's last byte symbol to a private-use code point if the model has an end-of-word suffix.
WORD_END_SHIFT = 0xE000
UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
MAX_CACHED_PAIRS = 1_000_000
DECODE_BATCH_SIZE = 256


def encode_documents(
    docs: DataFrame, tokenizer_path: str, decode: bool = False
) -> DataFrame:
    """Add a ``token_ids`` column and, if ``decode`` is set, the round-tripped text as ``decoded``.

    The tokenizer must be a byte-level BPE file from the tokenizers library, and the ids match that
    library's output. Special tokens are recognised in the text but never added. No truncation or
    padding is applied. Null or empty text produces no ids and decodes to an empty string.
    """
    file = _load_validated_tokenizer(tokenizer_path)

    def encode_batch(texts: list[bytes]) -> pa.StructArray:
        codec = kept(Codec, file)
        fields = {"token_ids": codec.encode(texts)}
        if decode:
            fields["decoded"] = codec.decode(fields["token_ids"])
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    output_schema = (
        "token_ids array<int>, decoded string" if decode else "token_ids array<int>"
    )
    return with_struct_fields(
        docs, map_slices(text_or_empty(), encode_batch, output_schema)
    )


def decode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, keeping special tokens.

    Null and out-of-vocabulary ids are skipped, and a null array decodes to an empty string.
    """
    file = _load_validated_tokenizer(tokenizer_path)
    ship_package(docs.sparkSession)

    @arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), DECODE_BATCH_SIZE):
                yield kept(Codec, file).decode(batch[start : start + DECODE_BATCH_SIZE])

    return docs.withColumn("decoded", decode_ids(coalesce("token_ids", F.array())))


class PrefixEncoder:
    """Encodes individual words, given as byte symbols, using a tokenizer file's ``model``."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        self._word_end = model.get("end_of_word_suffix")
        self._spellings: dict[int, str] = {}
        for symbol in (token for token in vocabulary if len(token) == 1):
            self._spellings[vocabulary[symbol]] = symbol
            if self._word_end:
                self._spellings[vocabulary[symbol + self._word_end]] = self._mark_end(
                    symbol
                )

        # _ranks maps each pair to its merge rank; _origins maps each token to (rank, left, right).
        self._ranks: dict[tuple[int, int], int] = {}
        self._origins = {token: (-1, token, token) for token in self._spellings}
        for rank, merge in enumerate(model["merges"]):
            left_text, right_text = (
                merge.split(" ") if isinstance(merge, str) else merge
            )
            left = vocabulary[left_text]
            right = vocabulary[right_text]
            # Skip unreachable merges, whose two tokens can never be adjacent.
            if (
                left in self._origins
                and right in self._origins
                and self._compatible(left, right)
            ):
                token = vocabulary[left_text + right_text]
                self._ranks[left, right] = rank
                self._origins[token] = rank, left, right
                self._spellings[token] = self._spellings[left] + self._spellings[right]

        # Store each token with a cache of its compatibility with preceding tokens.
        self._suffixes = ahocorasick.Automaton()
        for token, token_text in self._spellings.items():
            self._suffixes.add_word(token_text, (token, len(token_text), {}))
        self._suffixes.make_automaton()
        self._n_remembered = 0

    def encode(self, word: str) -> list[int]:
        """Return the token ids of a non-empty word."""
        last_tokens: list[int | None] = [None] * (len(word) + 1)
        back_pointers = [0] * len(last_tokens)
        for position, (token, length, pair_cache) in self._suffixes.iter(
            self._mark_end(word)
        ):
            end = position + 1
            if last_tokens[end] is None:
                before = last_tokens[end - length]
                is_compatible = pair_cache.get(before)
                if is_compatible or (
                    is_compatible is None and self._test_pair(before, token, pair_cache)
                ):
                    last_tokens[end], back_pointers[end] = token, end - length

        ids, end = [], len(word)
        while end:
            ids.append(last_tokens[end])
            end = back_pointers[end]
        return ids[::-1]

    def _test_pair(self, before: int | None, token: int, pair_cache: dict) -> bool:
        is_compatible = before is None or self._compatible(before, token)
        if self._n_remembered < MAX_CACHED_PAIRS:
            self._n_remembered += 1
            pair_cache[before] = is_compatible
        return is_compatible

    def _mark_end(self, word: str) -> str:
        return (
            word[:-1] + chr(ord(word[-1]) + WORD_END_SHIFT) if self._word_end else word
        )

    def _compatible(self, left: int, right: int) -> bool:
        """Return whether both tokens are fully formed before any merge crosses their boundary.

        Merges next to the boundary are undone in reverse order. At each step, the pair spanning
        the boundary exists until ``rank_limit``, the rank of the merge that consumes one of its
        tokens. Ties in rank are broken in favour of the leftmost merge.
        """
        ranks = self._ranks
        origins = self._origins
        rank_limit = math.inf
        while ranks.get((left, right), rank_limit) >= rank_limit:
            left_rank, _, inner_left = origins[left]
            right_rank, inner_right, _ = origins[right]
            if left_rank > right_rank:
                left, rank_limit = inner_left, left_rank
            elif right_rank >= 0:
                right, rank_limit = inner_right, right_rank + 1
            else:
                return True
        return False


class Codec:
    """Encodes and decodes full texts, caching token ids per word."""

    def __init__(self, file: TokenizerFile):
        self._splitter = PreTokenizer(file)
        self._decoder = self._splitter.library.decoder
        model = json.loads(file.content)["model"]
        added_tokens = self._splitter.added_tokens
        require_tokenizer_feature(model["type"] == "BPE", "a BPE model")
        require_tokenizer_feature(
            not any(map(model.get, UNSUPPORTED_OPTIONS)),
            f"none of {UNSUPPORTED_OPTIONS}",
        )
        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | added_tokens).items()
        }
        self._names = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )
        encoder = PrefixEncoder(model)

        def encode_and_pack(word: str) -> bytes:
            ids = (
                [added_tokens[word]]
                if word in added_tokens
                else encoder.encode(byte_symbols(word))
            )
            return array("i", ids).tobytes()

        self._packed_ids = Memo(encode_and_pack).__getitem__

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Return the token ids of each UTF-8 text."""
        words_per_text = (self._splitter.words(as_string(text)) for text in texts)
        packed = [b"".join(map(self._packed_ids, words)) for words in words_per_text]
        ids = np.frombuffer(b"".join(packed), np.int32)
        offsets = np.cumsum([0, *map(len, packed)]) // ids.itemsize
        return pa.ListArray.from_arrays(offsets, ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Without a decoder, tokens are joined with spaces."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self._names))
        flat_tokens = self._names.take(pa.array(flat_ids, mask=is_unknown))
        valid_prefix_counts = np.append(
            0, np.cumsum(flat_tokens.is_valid().to_numpy(zero_copy_only=False))
        )
        offsets = ids.offsets.to_numpy()
        tokens = pa.ListArray.from_arrays(
            valid_prefix_counts[offsets - offsets[0]], flat_tokens.drop_null()
        )
        if self._decoder is None:
            return pc.binary_join(tokens, " ")
        return pa.array(map(self._decoder.decode, tokens.to_pylist()), pa.string())


def _load_validated_tokenizer(path: str) -> TokenizerFile:
    """Load a tokenizer and build its codec on the driver to fail fast if it is unsupported."""
    file = TokenizerFile.read(path)
    kept(Codec, file)
    return file
