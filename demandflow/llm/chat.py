"""Pack conversations into token prefix trees, so that a model processes shared turns only once.

Sorting conversations by their turns puts them in the depth-first order of their prefix tree. Range partitioning
handles skew by spreading even a very common prefix, or many duplicates of one conversation, over many tasks.
Each task then builds its trees in a single pass, keeping only the current tree in memory.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import compress, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    isnull,
    lit,
    octet_length,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from demandflow.llm.chat_template import (
    ASSISTANT,
    CONTROL_STRINGS,
    parse,
    format_turn_parts,
    unescape,
)
from demandflow.llm.texts import MAX_SLICE_BYTES, slice_by_size
from demandflow.llm.tokenizing import LibraryEncoder, TokenizerFile

MAX_TREE_TOKENS = 8192
MAX_TREE_CONVERSATIONS = 4096

TREE_SCHEMA = """
    token_ids array<int>, position_ids array<int>, loss_weights array<int>,
    turns array<struct<start: int, stop: int, parent: int, attends: array<struct<start: int, stop: int>>>>,
    conversations array<struct<conv_id: long, last_turn: int>>"""
CONVERSATION_SCHEMA = """
    conv_id long, formatted string, turns array<struct<role: string, text: string>>, loss_text string"""

_TOKENS_PER_BATCH = 1 << 19

Turn = tuple[str, str]


@dataclass
class _TrieNode:
    """One turn in a prefix tree. ``attends`` lists its ancestors' token spans, with adjacent spans merged."""

    number: int
    turn: Turn
    ids: np.ndarray
    n_text_ids: int
    start: int
    position: int
    parent: int | None
    attends: list[tuple[int, int]]
    n_conversations: int = 0

    @property
    def stop(self) -> int:
        return self.start + len(self.ids)

    def visible(self) -> list[tuple[int, int]]:
        """Return the token spans that a child of this turn attends to."""
        if self.attends and self.attends[-1][1] == self.start:
            return [*self.attends[:-1], (self.attends[-1][0], self.stop)]
        return [*self.attends, (self.start, self.stop)]

    def loss_weights(self) -> np.ndarray:
        weights = np.zeros(len(self.ids), np.int32)
        if self.turn[0] == ASSISTANT:
            weights[-1 - self.n_text_ids : -1] = self.n_conversations
        return weights


class _ConversationTrie:
    """A prefix tree of conversations, which must be added in depth-first order."""

    def __init__(self) -> None:
        self.nodes: list[_TrieNode] = []
        self.conversations: list[tuple[int, int]] = []
        self._path: list[_TrieNode] = []

    def n_tokens(self) -> int:
        return self.nodes[-1].stop if self.nodes else 0

    def n_shared(self, turns: list[Turn]) -> int:
        """Return the number of leading turns that are already in the tree."""
        return sum(
            takewhile(
                bool, (node.turn == turn for node, turn in zip(self._path, turns))
            )
        )

    def add(
        self, conv_id: int, turns: list[Turn], encoded_turns: list[list[np.ndarray]]
    ) -> None:
        path = self._path = self._path[: self.n_shared(turns)]
        for turn, ids in zip(turns[len(path) :], encoded_turns[len(path) :]):
            parent = path[-1] if path else None
            node_args = (
                (parent.position + len(parent.ids), parent.number, parent.visible())
                if parent
                else (0, None, [])
            )
            path.append(
                _TrieNode(
                    len(self.nodes),
                    turn,
                    np.concatenate(ids),
                    len(ids[-2]),
                    self.n_tokens(),
                    *node_args
                )
            )
            self.nodes.append(path[-1])
        for node in path:
            node.n_conversations += 1
        self.conversations.append((conv_id, path[-1].number))

    def row(self) -> dict:
        positions = [
            np.arange(node.position, node.position + len(node.ids), dtype=np.int32)
            for node in self.nodes
        ]
        return {
            "token_ids": np.concatenate([node.ids for node in self.nodes]),
            "position_ids": np.concatenate(positions),
            "loss_weights": np.concatenate(
                [node.loss_weights() for node in self.nodes]
            ),
            "turns": [
                (node.start, node.stop, node.parent, node.attends)
                for node in self.nodes
            ],
            "conversations": self.conversations,
        }


def format_as_trees(
    conversations: DataFrame,
    tokenizer_path: str,
    max_tokens: int = MAX_TREE_TOKENS,
    max_conversations: int = MAX_TREE_CONVERSATIONS,
) -> DataFrame:
    """Pack ``(conv_id, turn, role, text)`` rows into prefix trees and return one training sequence per tree.

    - ``token_ids``: the tokens of each turn in the tree, once, in depth-first order. Control strings are
      assigned the ids after those of the file at ``tokenizer_path``, in ``CONTROL_STRINGS`` order.
    - ``position_ids``: each token's position within its own conversations.
    - ``loss_weights``: for the text of an assistant turn, the number of conversations sharing it; otherwise 0.
    - ``turns``: each turn's token span, its parent, and the spans of its ancestors. A token attends to those
      spans, and causally to its own turn.
    - ``conversations``: each conversation's id and last turn.

    A tree is emitted before it would exceed ``max_tokens`` or ``max_conversations``, and the next tree repeats
    the shared turns. Conversations are never split or truncated: like a document, each must fit in a task, and
    one longer than ``max_tokens`` gets its own tree. A null role or text is treated as empty. Turns are sorted
    by turn number (nulls last), then by role and text; duplicate rows are kept as separate turns. Rows with a
    null id form a single conversation. Other columns are ignored, and empty input produces no trees.
    """
    tokenizer_file = TokenizerFile(tokenizer_path)
    schema = StructType.fromDDL(TREE_SCHEMA)
    encoder = LibraryEncoder(tokenizer_file, special_as_text=True)
    arrow_schema = to_arrow_schema(schema)

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, int]]:
        tree = _ConversationTrie()
        for conv_id, turns, encoded_turns in _tokenize_conversations(
            batches, encoder, tokenizer_file.n_ids
        ):
            n_shared = tree.n_shared(turns)
            n_new_tokens = sum(
                len(ids) for turn in encoded_turns[n_shared:] for ids in turn
            )
            exceeds_max_tokens = (
                n_new_tokens and tree.n_tokens() + n_new_tokens > max_tokens
            )
            if tree.nodes and (
                not n_shared
                or exceeds_max_tokens
                or len(tree.conversations) >= max_conversations
            ):
                yield tree.row(), tree.n_tokens()
                tree = _ConversationTrie()
            tree.add(conv_id, turns, encoded_turns)
        if tree.nodes:
            yield tree.row(), tree.n_tokens()

    return _sort_depth_first(conversations).mapInArrow(
        lambda batches: _to_record_batches(build_trees(batches), arrow_schema), schema
    )


def read_conversations(trees: DataFrame, tokenizer_path: str) -> DataFrame:
    """Reconstruct each conversation from its tree by decoding the tokens that its last turn attends to.

    Returns ``conv_id``, the ``formatted`` text, the ``turns`` parsed from it, and ``loss_text``: all text with a
    positive loss weight, unescaped. The original text is recovered if the tokenizer is lossless, as byte-level
    tokenizers are.
    """
    tokenizer_file = TokenizerFile(tokenizer_path)
    schema = StructType.fromDDL(CONVERSATION_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def decode_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, int]]:
        decoder = tokenizer_file.load()

        def decode_segment(ids: np.ndarray) -> str:
            if ids[0] >= tokenizer_file.n_ids:
                return "".join(
                    CONTROL_STRINGS[token_id - tokenizer_file.n_ids] for token_id in ids
                )
            return decoder.decode(ids.tolist(), skip_special_tokens=False)

        for tree in (tree for batch in batches for tree in batch.to_struct_array()):
            for conv_id, ids, loss_mask in _paths(tree):
                boundaries = (
                    np.flatnonzero(
                        np.diff(ids >= tokenizer_file.n_ids) | np.diff(loss_mask)
                    )
                    + 1
                )
                segments = [
                    decode_segment(segment_ids)
                    for segment_ids in np.split(ids, boundaries)
                ]
                loss_text = "".join(
                    map(
                        unescape,
                        compress(segments, loss_mask[np.append(0, boundaries)]),
                    )
                )
                formatted = "".join(segments)
                yield dict(
                    zip(schema.names, (conv_id, formatted, parse(formatted), loss_text))
                ), len(ids)

    projected = trees.select("token_ids", "loss_weights", "turns", "conversations")
    return projected.mapInArrow(
        lambda batches: _to_record_batches(decode_trees(batches), arrow_schema), schema
    )


def _sort_depth_first(conversations: DataFrame) -> DataFrame:
    """Aggregate to one row per conversation, sorted so that conversations with a common prefix are adjacent."""
    role, text = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    turn_struct = struct(isnull("turn").alias("unnumbered"), "turn", role, text)
    grouped = conversations.groupBy(col("conv_id").cast("long").alias("conv_id")).agg(
        sort_array(collect_list(turn_struct)).alias("turns"),
        F.sum(octet_length(text)).alias("n_bytes"),
    )
    # Hashes are only a sort key. Turns are compared by value before they are merged.
    keyed = grouped.withColumn(
        "path", transform("turns", lambda turn: xxhash64(turn["role"], turn["text"]))
    )
    return (
        keyed.repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
        .drop("path")
    )


def _tokenize_conversations(
    batches: Iterator[pa.RecordBatch], encoder: LibraryEncoder, first_control_id: int
) -> Iterator[tuple[int, list[Turn], list[list[np.ndarray]]]]:
    """Yield each conversation's id, its turns, and the token ids of each turn's parts."""
    control_ids = {
        delimiter: np.array([first_control_id + i], np.int32)
        for i, delimiter in enumerate(CONTROL_STRINGS)
    }
    for batch in batches:
        for row_slice in slice_by_size(batch["n_bytes"].to_numpy(), MAX_SLICE_BYTES):
            rows = batch[row_slice].to_pylist()
            conversations = [
                [(turn["role"], turn["text"]) for turn in row["turns"]] for row in rows
            ]
            parts_by_turn = {
                turn: format_turn_parts(*turn)
                for turn in {turn for turns in conversations for turn in turns}
            }
            texts = [text for parts in parts_by_turn.values() for text in parts[1::2]]
            encoded = encoder(pa.array(texts, pa.large_string())).to_numpy(
                zero_copy_only=False
            )
            ids_by_text = dict(zip(texts, encoded)) | control_ids
            for row, turns in zip(rows, conversations):
                yield row["conv_id"], turns, [
                    [ids_by_text[text] for text in parts_by_turn[turn]]
                    for turn in turns
                ]


def _paths(tree: pa.StructScalar) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the id, token ids and loss mask of each conversation in the tree."""
    ids = tree["token_ids"].values.to_numpy()
    weights = tree["loss_weights"].values.to_numpy()
    for conversation in tree["conversations"].as_py():
        last_turn = tree["turns"][conversation["last_turn"]].as_py()
        indices = np.concatenate(
            [
                np.arange(span["start"], span["stop"])
                for span in (*last_turn["attends"], last_turn)
            ]
        )
        yield conversation["conv_id"], ids[indices], weights[indices] > 0


def _to_record_batches(
    rows: Iterable[tuple[dict, int]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group ``(row, token count)`` pairs into record batches of bounded size."""
    buffer, n_tokens = [], 0
    for row, n_row_tokens in rows:
        buffer.append(row)
        n_tokens += n_row_tokens
        if n_tokens >= _TOKENS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_tokens = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
