"""Load tokenizer files and pre-tokenize text for byte-level models."""

import functools
import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass, field
from pathlib import Path

import regex
from tokenizers import Tokenizer

# The split pattern of the ByteLevel pre-tokenizer in the tokenizers library.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Byte-level vocabularies map unprintable bytes to code points starting at 256.
UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
UNPRINTABLE_TO_CODE_POINT = {
    byte: 256 + index for index, byte in enumerate(UNPRINTABLE_BYTES)
}
BYTE_SYMBOLS = "".join(map(chr, range(256))).translate(UNPRINTABLE_TO_CODE_POINT)
EMOJI = (*range(0x1F1E6, 0x1F200), *range(0x1F300, 0x1FB00))
# Matches a regex character class (group 1) or any other escape sequence.
CHARACTER_CLASS = re.compile(r"(\[(?:\\.|[^\]\\])*\]|\\[pP]\{\w+\}|\\[sSdDwW])|\\.")


class UnsupportedTokenizerError(ValueError):
    """Raised when a tokenizer has a step that only its own library supports."""


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer file's content, serialized with the job so executors need no local copy."""

    suffix: str
    digest: str
    content: bytes = field(compare=False, repr=False)

    @classmethod
    def read(cls, path: str | os.PathLike) -> "TokenizerFile":
        """Read a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file."""
        file = Path(path)
        if file.suffix not in (".json", ".model"):
            raise ValueError(f"{path} is neither a .json nor a .model file.")
        content = file.read_bytes()
        return cls(file.suffix, hashlib.sha256(content).hexdigest(), content)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_symbols(word: str) -> str:
    """Encode a word in the byte-level alphabet, with one character per UTF-8 byte."""
    return word.encode().decode("latin-1").translate(BYTE_SYMBOLS)


def require_tokenizer_feature(condition: object, feature: str) -> None:
    """Raise ``UnsupportedTokenizerError`` naming ``feature`` unless ``condition`` holds."""
    if not condition:
        raise UnsupportedTokenizerError(
            f"This is not a plain byte-level BPE: it needs {feature}."
        )


class PreTokenizer:
    """Preprocessing for a byte-level tokenizer: added-token matching, normalization and splitting.

    The library tracks per-character offsets through these steps, which costs more than the steps
    themselves, so they are reimplemented here. Texts with newer characters, for which the library's
    Unicode tables may differ from Python's, fall back to the library.
    """

    def __init__(self, file: TokenizerFile):
        require_tokenizer_feature(file.suffix == ".json", "a .json file")
        config = json.loads(file.content)
        self._normalizers = list(
            map(_build_normalizer, _steps(config["normalizer"], "normalizers"))
        )
        self._pattern = _build_word_pattern(
            _steps(config["pre_tokenizer"], "pretokenizers")
        )
        for token in config["added_tokens"]:
            is_normalized = token["normalized"] and self._normalizers
            has_boundary_rule = (
                token["lstrip"] or token["rstrip"] or token["single_word"]
            )
            require_tokenizer_feature(
                not (is_normalized or has_boundary_rule),
                "added tokens that match as they are written",
            )

        self.added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self.added_tokens, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._recent = re.compile(f"[^{re.escape(_get_stable_characters())}]")
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        self.library = Tokenizer.from_str(json.dumps(config | {"model": empty_model}))

    def words(self, text: str) -> list[str]:
        """Split a text into normalized words and added tokens, in order."""
        words = []
        for part in self._added.split(text):
            words += [part] if part in self.added_tokens else self._split(part)
        return words

    def _split(self, text: str) -> list[str]:
        if self._recent.search(text):
            if self.library.normalizer:
                text = self.library.normalizer.normalize_str(text)
            pieces = self.library.pre_tokenizer.pre_tokenize_str(text)
            return [text[start:end] for _, (start, end) in pieces]
        for normalize in self._normalizers:
            text = normalize(text)
        return self._pattern.findall(text)


@functools.cache
def _get_stable_characters() -> str:
    """Return the sorted BMP characters in Unicode 3.2 whose lower case is too, plus emoji."""
    assigned = {
        chr(n) for n in range(0x10000) if unicodedata.ucd_3_2_0.category(chr(n)) != "Cn"
    }
    stable = sorted(char for char in assigned if assigned.issuperset(char.lower()))
    return "".join([*stable, *map(chr, EMOJI)])


def _compile_pattern(pattern: str) -> re.Pattern:
    """Compile a pattern, expanding its Unicode classes into ranges of stable characters.

    ``re`` does not support those classes, but is twice as fast as ``regex``, which does.
    """

    def expand_class(match: re.Match) -> str:
        if not match[1]:
            return match[0]
        runs = regex.findall(f"{match[1]}+", _get_stable_characters())
        ranges = "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in runs)
        return f"[{ranges}]" if ranges else "(?:(?!))"

    return re.compile(CHARACTER_CLASS.sub(expand_class, pattern))


def _steps(step: dict | None, key: str) -> list[dict]:
    if step is None:
        return []
    return step[key] if step["type"] == "Sequence" else [step]


def _build_normalizer(step: dict) -> Callable[[str], str]:
    if step["type"] == "Lowercase":
        # The library lower-cases one character at a time, so it never produces a final sigma.
        return lambda text: text.replace("Σ", "σ").lower()
    if step == {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
        return functools.partial(_compile_pattern(r"\s(?:\s+|(?<! ))").sub, " ")
    require_tokenizer_feature(
        step["type"] in ("NFC", "NFD", "NFKC", "NFKD"), "a Unicode normaliser"
    )
    return functools.partial(unicodedata.normalize, step["type"])


def _build_word_pattern(steps: list[dict]) -> re.Pattern:
    step_types = [step["type"] for step in steps]
    require_tokenizer_feature(
        step_types in (["ByteLevel"], ["Split", "ByteLevel"]),
        "a byte-level pre-tokenizer",
    )
    require_tokenizer_feature(
        not steps[-1]["add_prefix_space"], "texts without an added space"
    )
    require_tokenizer_feature(
        steps[-1].get("use_regex", True) == (len(steps) == 1),
        "exactly one word pattern",
    )
    if len(steps) == 1:
        return _compile_pattern(BYTE_LEVEL_PATTERN)
    split = steps[0]
    require_tokenizer_feature(
        split["behavior"] == "Removed" and split["invert"],
        "a pattern that matches words",
    )
    pattern = _compile_pattern(
        split["pattern"].get("Regex") or re.escape(split["pattern"]["String"])
    )
    require_tokenizer_feature(
        not pattern.groups and not pattern.match(""),
        "a pattern without groups or empty words",
    )
    return pattern
