"""A byte-level BPE tokenizer as its JSON file defines it: tokens, merges and word splitting."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain, count
from pathlib import Path

import regex
import tokenizers

from shutterhouse.llm.transducer import MergeTransducer

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# How the byte-level pre-tokenizer splits text when it is told to.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
# Up to the end of Latin Extended-B, all Unicode versions in use agree and NFC changes nothing.
_NON_LATIN_PATTERN = re.compile(f"[^\\x00-{chr(0x24F)}]")


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in `folder`, by default that in `TOKENIZER_DIR`."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(f"Name the folder of {name}, or set {TOKENIZER_DIR_ENV_VAR}.")
    return Path(folder, name)


def byte_characters() -> list[str]:
    """Return the character that spells each byte in a vocabulary: itself if it is printable."""
    stand_ins = count(256)
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return [chr(byte if byte in printable else next(stand_ins)) for byte in range(256)]


class Vocabulary:
    """Everything that encoding and decoding need of a tokenizer file, ready to send to tasks.

    A file that uses a feature beyond those handled here is refused with a `ValueError`.
    """

    def __init__(self, path: str | Path) -> None:
        definition = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_supported_features(definition)
        model = definition["model"]
        characters = byte_characters()
        ids = model["vocab"]
        word_end = model["end_of_word_suffix"] or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.transducer = MergeTransducer(
            [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        )
        self.symbols = [ids[character] for character in characters]
        self.last_symbols = [(ids[character + word_end],) for character in characters]

        self.added = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        steps = _component_steps(definition["normalizer"], "normalizers")
        self.lower_case = {"type": "Lowercase"} in steps
        self.word_pattern = regex.compile(_split_pattern(definition))
        library = tokenizers.Tokenizer.from_file(str(path))
        self.normalizer = library.normalizer
        self.pre_tokenizer = library.pre_tokenizer

        # Without a decoder, tokens are written as they are spelled, with spaces between them.
        self.separator = b"" if definition["decoder"] else b" "
        byte_of = {character: byte for byte, character in enumerate(characters)}
        self.token_bytes: list[bytes | None] = [None] * (
            max((ids | self.added).values()) + 1
        )
        for token, number in (ids | self.added).items():
            as_bytes = definition["decoder"] and all(
                character in byte_of for character in token
            )
            self.token_bytes[number] = (
                bytes(map(byte_of.get, token)) if as_bytes else token.encode()
            )

    def words(self, text: str) -> Iterator[str | int]:
        """Normalise and split text into words. An added token comes as its id."""
        for place, stretch in enumerate(self.added_pattern.split(text)):
            if place % 2:
                yield self.added[stretch]
            elif not _NON_LATIN_PATTERN.search(stretch):
                plain = stretch.lower() if self.lower_case else stretch
                yield from self.word_pattern.findall(plain)
            else:
                # Unicode tables differ by version, and the file means those of its own library.
                plain = (
                    self.normalizer.normalize_str(stretch)
                    if self.normalizer
                    else stretch
                )
                yield from (
                    plain[a:b]
                    for _, (a, b) in self.pre_tokenizer.pre_tokenize_str(plain)
                )

    def encode_word(self, word: str) -> Iterator[int]:
        """Stream a word's bytes through the transducer; the last one carries the word's end."""
        data = word.encode()
        symbols = chain(
            map(self.symbols.__getitem__, data[:-1]), self.last_symbols[data[-1]]
        )
        return self.transducer.encode(symbols)


def _component_steps(part: dict | None, key: str) -> list[dict]:
    return [] if part is None else part.get(key, [part])


def _split_pattern(definition: dict) -> str | None:
    match _component_steps(definition["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return None if definition["normalizer"] else _BYTE_LEVEL_SPLIT
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            drops_white_space = " " not in "".join(regex.findall(pattern, " a  b 1 . "))
            return pattern if drops_white_space else None
    return None


def _validate_supported_features(definition: dict) -> None:
    model = definition["model"]
    added = definition["added_tokens"]
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    known_steps = ({"type": "NFC"}, {"type": "Lowercase"}, _WHITESPACE_NORMALIZER)
    supported = {
        "model": model["type"] == "BPE" and not any(map(model.get, model_options)),
        "normalizer": all(
            step in known_steps
            for step in _component_steps(definition["normalizer"], "normalizers")
        ),
        "pre-tokenizer": _split_pattern(definition) is not None,
        "decoder": not definition["decoder"]
        or definition["decoder"]["type"] == "ByteLevel",
        "added tokens": not any(
            any(map(token.get, token_options)) or re.search(r"\s", token["content"])
            for token in added
        ),
    }
    if unsupported := [
        part for part, is_supported in supported.items() if not is_supported
    ]:
        raise ValueError(f"Not supported in this tokenizer: {', '.join(unsupported)}.")
