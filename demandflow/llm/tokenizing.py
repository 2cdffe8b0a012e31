"""Load ``tokenizers`` library files and split texts into chunks without changing their tokenization.

Words repeat across a corpus, so tokenizing each distinct chunk once is many times faster than tokenizing full texts.
"""

import json
import os
import re
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from demandflow.llm.texts import CachedTransform, to_list, flat_map, split_chunks

# Pre-tokenization regex used by the lowercasing word tokenizer.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Tokenizer steps that never cross a chunk boundary, each listed with the settings required for that guarantee.
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_CHUNK_SAFE_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False},
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]

# Byte-level words use code points below this offset. Code points at or above it are placeholders for added tokens.
ADDED_TOKEN_OFFSET = 0x200


def build_byte_alphabet() -> str:
    """Return the byte-to-character mapping of a byte-level vocabulary. Printable non-space bytes map to themselves."""
    unused_code_points = iter(range(256, 512))
    return "".join(
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(unused_code_points)
        )
        for byte in range(256)
    )


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to a tokenizer file in ``directory``, which defaults to the ``TOKENIZER_DIR`` env variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(directory, name))


class TokenizerFile:
    """A tokenizer definition, read on the driver and sent to the executors as a JSON string."""

    def __init__(self, path: str) -> None:
        self._source = Path(path).read_text(encoding="utf-8")
        definition = self.definition()
        added_ids = [token["id"] for token in definition["added_tokens"]]
        self.n_ids: int = max([*definition["model"]["vocab"].values(), *added_ids]) + 1
        self.is_familiar = _supports_chunking(definition)

        self._starts_word = np.arange(256) > ord(" ")
        self._starts_word[_UNICODE_SPACE_LEAD_BYTES] = False
        self._outside_added = np.ones((256, 256), bool)
        for token in definition["added_tokens"]:
            token_bytes = token["content"].encode()
            self._starts_word[token_bytes[0]] = False
            for pair in pairwise(token_bytes):
                self._outside_added[pair] = False

    def definition(self) -> dict:
        """Return the parsed tokenizer JSON."""
        return json.loads(self._source)

    def load(self) -> Tokenizer:
        """Load the tokenizer without truncation or padding, single-threaded by default to match a Spark task."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._source)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def chunks(self, texts: pa.Array) -> pa.Array:
        """Split each text into independently tokenizable chunks, or a single chunk if chunking is unsupported."""
        return split_chunks(texts, self._cuts)

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Find split offsets: before a word's leading space, before a word at line start, and after a Latin-script word."""
        if not self.is_familiar:
            return np.empty(0, np.int64)
        is_space = data == ord(" ")
        space_offsets = np.flatnonzero(is_space[:-1])
        # In UTF-8, Latin-1 letters are 0xC3 followed by anything but 0x97 or 0xB7.
        is_letter_end = (data | 0x20) - ord("a") < 26
        is_letter_end[1:] |= (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
        word_ends = (
            np.flatnonzero(
                is_letter_end[:-1] & ~(is_letter_end | is_space | (data >= 0x80))[1:]
            )
            + 1
        )
        line_starts = np.flatnonzero(data[1:-1] == ord("\n")) + 2
        line_starts = line_starts[
            (data[line_starts - 2] > ord(" "))
            & (data[line_starts - 2] < 0x80)
            & self._starts_word[data[line_starts]]
        ]
        boundaries = np.append(word_ends, line_starts)
        boundaries = boundaries[
            self._outside_added[data[boundaries - 1], data[boundaries]]
        ]
        return np.append(
            space_offsets[self._starts_word.take(data[1:].take(space_offsets))],
            boundaries,
        )


class WordSplitter:
    """Normalize and pre-tokenize chunks into the words passed to a byte-level tokenizer's model.

    The added token at index ``n`` becomes the placeholder ``chr(ADDED_TOKEN_OFFSET + n)``, unless ``added_as_text``
    is set. Splitting is delegated to the library. However, tokenizers that support chunking transform runs of Latin
    letters character by character, so those use a precomputed translation table, which is several times faster
    than calling the library for each word.
    """

    def __init__(
        self, tokenizer_file: TokenizerFile, added_as_text: bool = False
    ) -> None:
        tokenizer = tokenizer_file.load()
        added_tokens = (
            [] if added_as_text else tokenizer_file.definition()["added_tokens"]
        )
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self.added_ids = {
            chr(ADDED_TOKEN_OFFSET + index): token["id"]
            for index, token in enumerate(added_tokens)
        }
        self._added = {
            token["content"]: placeholder
            for token, placeholder in zip(added_tokens, self.added_ids)
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        self._spellings: list[str] = []
        if tokenizer_file.is_familiar and not any(
            content.isalpha() for content in self._added
        ):
            self._spellings = [
                "".join(self._words(f"{chr(code_point)}a"))[:-1]
                for code_point in range(256)
            ]

    def __call__(self, chunks: pa.Array) -> Iterator[list[str]]:
        fast_path_mask = pc.and_(
            pc.match_substring_regex(chunks, "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"),
            bool(self._spellings),
        )
        for chunk, use_fast_path in zip(to_list(chunks), to_list(fast_path_mask)):
            yield (
                [chunk.translate(self._spellings)]
                if use_fast_path
                else self._words(chunk)
            )

    def _words(self, chunk: str) -> list[str]:
        words = []
        for part in self._added_pattern.split(chunk):
            if part in self._added:
                words.append(self._added[part])
            else:
                normalized = (
                    part
                    if self._normalizer is None
                    else self._normalizer.normalize_str(part)
                )
                words += [
                    word for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return words


class LibraryEncoder:
    """Encode texts to token ids, matching the ``tokenizers`` library with ``add_special_tokens=False``.

    If ``special_as_text`` is set, special tokens that appear in a text are encoded as ordinary text.
    """

    def __init__(
        self, tokenizer_file: TokenizerFile, special_as_text: bool = False
    ) -> None:
        self._file = tokenizer_file
        self._special_as_text = special_as_text
        self._split = (
            WordSplitter(tokenizer_file, special_as_text)
            if tokenizer_file.is_familiar
            else None
        )
        self._tokenizer: Tokenizer | None = None
        self._chunk_ids = CachedTransform(self._encode_chunks)

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._tokenizer is None:
            self._tokenizer = self._file.load()
            self._tokenizer.encode_special_tokens = self._special_as_text
        if self._split:
            return flat_map(self._file.chunks(texts), self._chunk_ids)
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array(
            [encoding.ids for encoding in encodings], pa.large_list(pa.int32())
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        tokenize = self._tokenizer.model.tokenize
        added_ids = self._split.added_ids
        ids, offsets = [], [0]
        for words in self._split(chunks):
            for word in words:
                ids += (
                    [added_ids[word]]
                    if word in added_ids
                    else [token.id for token in tokenize(word)]
                )
            offsets.append(len(ids))
        return pa.LargeListArray.from_arrays(
            pa.array(offsets, pa.int64()), pa.array(ids, pa.int32())
        )


def _supports_chunking(definition: dict) -> bool:
    """Return whether the tokenizer is byte-level and known to tokenize adjacent chunks independently."""

    def matches_any(step: dict, supported_steps: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(key) == value for key, value in expected.items())
            for expected in supported_steps
        )

    splitter, *remaining_steps = _get_stage_steps(
        definition["pre_tokenizer"], "pretokenizers"
    ) or [{}]
    may_cross_boundary = (
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or token["normalized"]
        or " " in token["content"]
        for token in definition["added_tokens"]
    )
    return (
        matches_any(splitter, _WORD_SPLITTERS)
        and all(
            matches_any(step, _CHUNK_SAFE_STEPS)
            for step in _get_stage_steps(definition["normalizer"], "normalizers")
            + remaining_steps
        )
        and [splitter, *remaining_steps][-1]["type"] == "ByteLevel"
        and not any(may_cross_boundary)
    )


def _get_stage_steps(stage: dict | None, sequence_key: str) -> list[dict]:
    return [] if stage is None else stage.get(sequence_key, [stage])
