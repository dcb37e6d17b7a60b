"""Load a tokenizer file and split texts into pre-tokens without changing their token ids."""

import json
import os
import re
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tripflow.llm.tasks import buffers_to_strings, strings_to_buffers

# Tokenizer pipeline steps that are known to process each pre-token independently.
_LOWERCASE = {"type": "Lowercase"}
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_LOCAL_NORMALIZERS = [{"type": "NFC"}, _LOWERCASE, _COLLAPSE_WHITESPACE]
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

# Bit flags for the class of the character before a candidate split point.
_NOT_SPACE, _LETTER = 1, 2
# Characters with a lower UTF-8 lead byte are never combining marks.
_FIRST_COMBINING_MARK_BYTE = 0xCC
# Lowercase ASCII and Latin-1 letters in UTF-8, which the steps above never modify or split.
_PLAIN_LETTERS = rb"(?:[a-z]++|\xc3[\x9f-\xb6\xb8-\xbf])++"
# Byte-level models map unprintable bytes, in order, to code points starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODEPOINT = [
    0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte
    for byte in range(256)
]


def resolve_tokenizer_path(name: str) -> str:
    """Resolve a bare file name against ``TOKENIZER_DIR``; return any other path unchanged."""
    return (
        name
        if os.path.dirname(name)
        else os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


class Vocabulary:
    """A ``tokenizers`` definition (``.json``) or a ``sentencepiece`` model (``.model``).

    The file is read on construction and serialized with this object. Texts are encoded without adding BOS, EOS or
    other tokens, and without truncation or padding. Special tokens within a text get the library's default handling.
    """

    def __init__(self, path: str):
        file = Path(resolve_tokenizer_path(path))
        if file.suffix not in (".json", ".model"):
            raise ValueError(f"{file.name} is neither a .json nor a .model tokenizer")
        self._content = file.read_bytes()
        self._is_json = file.suffix == ".json"
        self._rules = (
            _WordRules.of(json.loads(self._content)) if self._is_json else None
        )

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "encode"}

    @cached_property
    def encode(self) -> Callable[[bytes], list[int]]:
        """The encoder from UTF-8 bytes to token ids. Plain words go directly to the model, which is 4x as fast."""
        if not self._is_json:
            processor = SentencePieceProcessor(model_proto=self._content)
            return lambda text: processor.encode(text.decode(errors="replace"))
        tokenizer = Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        rules, model = self._rules, tokenizer.model

        def encode(text: bytes) -> list[int]:
            if match := rules and rules.plain_word.fullmatch(text):
                return [
                    token.id
                    for token in model.tokenize(
                        match[1].decode("latin-1").translate(_BYTE_TO_CODEPOINT)
                    )
                ]
            return tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids

        return encode

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into pre-tokens and return them with the offset of each text's first pre-token.

        Concatenating the ids of a text's pre-tokens gives the ids of the text. If the tokenizer's steps are not
        known to be safe for splitting, each text is a single pre-token.
        """
        data, offsets = strings_to_buffers(texts)
        is_start = np.zeros(len(data) + 1, bool)
        if self._rules and len(data) > 2:
            data = self._rules.folded(data)
            is_start[2:-1] = self._rules.cuts(data)
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        return buffers_to_strings(data, starts), np.searchsorted(starts, offsets)


@dataclass(frozen=True)
class _WordRules:
    """A tokenizer's guaranteed word boundaries and byte normalization rules.

    A word ends between non-whitespace and whitespace, and between a letter and punctuation. For each byte pair,
    ``needed`` holds the flag required to split between the two bytes.
    """

    needed: np.ndarray
    folding: bytes
    specials: list[bytes]
    plain_word: re.Pattern

    @classmethod
    def of(cls, definition: dict) -> "_WordRules | None":
        """Build the rules from a tokenizer definition, or return None if any step is not known to be compatible."""
        normalizers = _steps(definition["normalizer"], "normalizers")
        steps = _steps(definition["pre_tokenizer"], "pretokenizers")
        added_tokens = definition["added_tokens"]
        drops_spaces = steps[:1] == [_WORD_SPLIT]
        step_configs = [
            (step["type"], step.get("add_prefix_space"), step.get("use_regex", True))
            for step in steps
        ]
        if (
            any(step not in _LOCAL_NORMALIZERS for step in normalizers)
            or step_configs[drops_spaces:] != [("ByteLevel", False, not drops_spaces)]
            or any(
                token[flag]
                for token in added_tokens
                for flag in ("single_word", "lstrip", "rstrip", "normalized")
            )
            or any(re.fullmatch(r"[\w ]*", token["content"]) for token in added_tokens)
            or definition["model"].get("dropout")
        ):
            return None
        flags = np.zeros((256, 256), np.uint8)
        special_tokens = [token["content"].encode() for token in added_tokens]
        flags[:, list(b" \t\r\n")], flags[:, list(string.punctuation.encode())] = (
            _NOT_SPACE,
            _LETTER,
        )
        for special_token in special_tokens:
            flags[list(special_token[:-1]), list(special_token[1:])] = 0
        byte_map = (
            bytes.maketrans(b"\t\r\n", b"   ")
            if _COLLAPSE_WHITESPACE in normalizers
            else bytes(range(256))
        )
        plain_word = re.compile(
            (b" ?(%s)" if drops_spaces else b"( ?%s)") % _PLAIN_LETTERS
        )
        return cls(
            flags.ravel(),
            byte_map.lower() if _LOWERCASE in normalizers else byte_map,
            special_tokens,
            plain_word,
        )

    def folded(self, data: np.ndarray) -> np.ndarray:
        """Apply ASCII normalization early to reduce the number of distinct pre-tokens.

        Skip the whole buffer if it may contain a special token, since those are matched before normalization.
        Skip bytes that may precede a combining mark, since case can affect whether the mark composes.
        """
        normalized = data.tobytes().translate(self.folding)
        if any(
            special_token.translate(self.folding) in normalized
            for special_token in self.specials
        ):
            return data
        return np.where(
            np.append(data[1:] < _FIRST_COMBINING_MARK_BYTE, True),
            np.frombuffer(normalized, np.uint8),
            data,
        )

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask over ``data[2:]`` that is nonzero where a word starts."""
        pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        return _build_char_suffix_flags()[pairs[:-1]] & self.needed[pairs[1:]]


def _steps(step: dict | None, children_key: str) -> list[dict]:
    return step.get(children_key, [step]) if step else []


@cache
def _build_char_suffix_flags() -> np.ndarray:
    """Build a lookup table from each byte pair to the flags that hold for any character ending in it."""
    flags = np.full((256, 256), _NOT_SPACE, np.uint8)
    for character in map(chr, range(0x3001)):
        *prefix, last_byte = character.encode()
        suffix_index = prefix[-1:] or slice(None), last_byte
        # Some regex engines treat U+180E as whitespace.
        if character.isspace() or character == "\u180e":
            flags[suffix_index] = 0
        elif character < "\u0530" and character.lower().isalpha():
            flags[suffix_index] = _NOT_SPACE | _LETTER
    return flags.ravel()
