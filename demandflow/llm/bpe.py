"""Byte-level BPE encoding and decoding from a tokenizer file, with ids identical to the ``tokenizers`` library.

That library runs the normalization and pre-tokenization steps defined in the file. This module converts words
to tokens (:mod:`demandflow.llm.merges`) and tokens to text. Neither direction requires a shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from demandflow.llm.merges import MergeTable
from demandflow.llm.texts import (
    ArrayTransform,
    CachedTransform,
    to_list,
    flat_map,
    list_offsets,
    sizes_to_offsets,
    slice_by_size,
    make_text_udf,
)
from demandflow.llm.tokenizing import (
    ADDED_TOKEN_OFFSET,
    TokenizerFile,
    WordSplitter,
    build_byte_alphabet,
)

# Merging and decoding use about 100 bytes of working memory per symbol or id.
_MAX_BATCH_SIZE = 1 << 17


class BpeEncoder:
    """Encodes texts as token ids."""

    def __init__(self, tokenizer_file: TokenizerFile) -> None:
        definition = _validate_definition(tokenizer_file.definition())
        self._file = tokenizer_file
        self._split = WordSplitter(tokenizer_file)
        vocabulary = definition["model"]["vocab"]
        added_ids = self._split.added_ids

        # Character-to-symbol lookup: row 0 is for non-final characters, row 1 for the last character of a word.
        self._symbols = np.zeros((2, ADDED_TOKEN_OFFSET + len(added_ids)), np.int64)
        word_suffix = definition["model"].get("end_of_word_suffix") or ""
        for character in build_byte_alphabet():
            self._symbols[:, ord(character)] = (
                vocabulary[character],
                vocabulary[character + word_suffix],
            )
        self._symbols[:, ADDED_TOKEN_OFFSET:] = list(added_ids.values())

        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in definition["model"]["merges"]
        )
        rules = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        code_points = [*map(ord, build_byte_alphabet()), *map(ord, added_ids)]
        self.merges = MergeTable(
            rules,
            np.unique(self._symbols[:, code_points]).tolist(),
            tokenizer_file.n_ids,
        )
        self._chunk_ids, self._word_ids = CachedTransform(
            self._encode_chunks
        ), CachedTransform(self._encode_words)

    def __call__(self, texts: pa.Array) -> pa.Array:
        return flat_map(self._file.chunks(texts), self._chunk_ids)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        return flat_map(
            pa.array(self._split(chunks), pa.large_list(pa.large_string())),
            self._word_ids,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        return _convert_in_batches(
            self._merge_words, words, pc.utf8_length(words).to_numpy()
        )

    def _merge_words(self, words: pa.Array) -> pa.Array:
        code_points = np.frombuffer("".join(to_list(words)).encode("utf-32-le"), "<u4")
        offsets = sizes_to_offsets(pc.utf8_length(words).to_numpy())
        is_word_end = np.zeros(len(code_points), np.intp)
        is_word_end[offsets[1:] - 1] = 1
        return self.merges.encode(self._symbols[is_word_end, code_points], offsets)


class BpeDecoder:
    """Decodes token ids to texts, keeping special tokens and skipping out-of-vocabulary ids."""

    def __init__(self, tokenizer_file: TokenizerFile) -> None:
        definition = _validate_definition(tokenizer_file.definition())
        vocabulary = definition["model"]["vocab"] | {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        self._to_bytes = definition["decoder"] is not None
        char_to_byte = {
            character: byte for byte, character in enumerate(build_byte_alphabet())
        }
        token_bytes = [None] * (tokenizer_file.n_ids + 1)
        for token, token_id in vocabulary.items():
            is_byte_level = self._to_bytes and all(
                character in char_to_byte for character in token
            )
            token_bytes[token_id] = (
                bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
            )
        self._spellings = pa.array(token_bytes, pa.large_binary())

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        return _convert_in_batches(
            self._spell, id_lists, np.diff(list_offsets(id_lists))
        )

    def _spell(self, id_lists: pa.Array) -> pa.Array:
        unknown_id = len(self._spellings) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        tokens = self._spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        offsets = sizes_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
            list_offsets(id_lists)
        ]
        separator = pa.scalar(b"" if self._to_bytes else b" ", pa.large_binary())
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, tokens.drop_null()), separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def encode(
    documents: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Encode ``text_col`` into token ids in ``ids_col``, using the tokenizer file at ``tokenizer_path``.

    No special tokens are inserted, and nothing is truncated or padded. A special token that appears in the text
    is encoded as its id. Null text is treated as empty and produces no ids.
    """
    return documents.withColumn(
        ids_col,
        make_text_udf(BpeEncoder(TokenizerFile(tokenizer_path)), "array<int>")(
            text_col
        ),
    )


def decode(
    documents: DataFrame,
    tokenizer_path: str,
    ids_col: str = "token_ids",
    text_col: str = "decoded",
) -> DataFrame:
    """Decode the token ids in ``ids_col`` into ``text_col``. Null ids decode to an empty string.

    With a byte-level decoder, token bytes are concatenated and decoded as UTF-8, with invalid sequences replaced
    by U+FFFD. If the tokenizer file has no decoder, the raw vocabulary tokens are joined with spaces.
    """
    decoder = BpeDecoder(TokenizerFile(tokenizer_path))

    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return decoder(id_lists)

    return documents.withColumn(text_col, arrow_udf(decode_ids, "string")(ids_col))


def round_trip(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add the ``token_ids`` column of :func:`encode` and the ``decoded`` column of :func:`decode` in one UDF.

    This needs one Python worker per task, whereas chaining the two functions needs two and doubles memory use.
    """
    tokenizer_file = TokenizerFile(tokenizer_path)
    encoder = BpeEncoder(tokenizer_file)
    decoder = BpeDecoder(tokenizer_file)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encoder(texts)
        return pa.StructArray.from_arrays([ids, decoder(ids)], ["token_ids", "decoded"])

    result = make_text_udf(encode_and_decode, "token_ids array<int>, decoded string")(
        "text"
    )
    return documents.withColumns(
        {name: result[name] for name in ("token_ids", "decoded")}
    )


def _convert_in_batches(
    convert: ArrayTransform, values: pa.Array, sizes: np.ndarray
) -> pa.Array:
    return pa.concat_arrays(
        [convert(values[batch]) for batch in slice_by_size(sizes, _MAX_BATCH_SIZE)]
        or [convert(values)]
    )


def _validate_definition(definition: dict) -> dict:
    """Return the tokenizer definition, or raise ``ValueError`` if it uses an unsupported feature."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    decoder = definition["decoder"]
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    unsupported = [
        option
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(option)
    ]
    unsupported += [
        f"{option} on {token['content']}"
        for token in definition["added_tokens"]
        for option in ("lstrip", "rstrip", "single_word", "normalized")
        if token[option]
    ]
    if (
        model.get("type") != "BPE"
        or last_step.get("type") != "ByteLevel"
        or decoder
        and decoder["type"] != "ByteLevel"
    ):
        unsupported.append(
            "a model, pre-tokenizer or decoder other than byte-level BPE"
        )
    if unsupported:
        raise ValueError(f"Unsupported tokenizer: it uses {', '.join(unsupported)}")
    return definition
