"""Chat conversations as training text with a loss mask over the assistant's tokens.

A turn is rendered as START role BODY text END.  These control strings, and others that chat models
read as control, are escaped wherever a text holds them, so no text can open or close a turn.  Each
conversation is encoded once with character offsets; the sorted spans of the assistant texts are
then matched with the sorted token spans by binary search.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, BODY, END = "<|turn|>", "<|text|>", "<|end|>"
# Control strings of common chat formats.
CONTROL = (START, BODY, END, "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
VOCABULARY = "byte_bpe_50k.json"

# Each control string after its first character, which occurs in it only once.  A backslash goes
# there, and one more where a text has some already, so that taking one away restores any text.
_REST = "|".join(re.escape(c[1:]) for c in CONTROL)
_ESCAPE = re.compile(rf"([<\[])(?=\\*(?:{_REST}))")
_UNESCAPE = re.compile(rf"([<\[])\\(?=\\*(?:{_REST}))")
_TURN = re.compile(f"{re.escape(START)}(.*?){re.escape(BODY)}(.*?){re.escape(END)}", re.DOTALL)

FORMATTED = "conv_id long, text string, ids array<int>, loss_mask array<boolean>"


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray]:
    """The formatted text and the spans (rows of start, end) of the non-empty assistant texts."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = START + escape(role) + BODY, escape(text)
        if role == "assistant" and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts back from a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


class ChatTokenizer:
    """A byte-level vocabulary in which the turn marks are tokens of their own."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, processors

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.add_special_tokens([START, BODY, END])
        self.tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)

    def encode(self, text: str, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids, and whether each token lies in one of the sorted spans."""
        encoding = self.tokenizer.encode(text, add_special_tokens=False)
        offsets = np.array(encoding.offsets, np.int64).reshape(-1, 2)
        first = np.searchsorted(offsets[:, 1], spans[:, 0], "right")
        last = np.searchsorted(offsets[:, 0], spans[:, 1], "left")
        change = np.zeros(len(offsets) + 1, np.int64)
        np.add.at(change, first, 1)
        np.add.at(change, last, -1)
        return np.array(encoding.ids, np.int32), np.cumsum(change)[:-1] > 0

    def decode(self, ids: np.ndarray) -> str:
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)


def loss_texts(tokenizer: ChatTokenizer, ids: np.ndarray, mask: np.ndarray) -> list[str]:
    """What the masked tokens say, unescaped: one text for each run of masked tokens."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.astype(np.int8), [0]])))
    return [unescape(tokenizer.decode(ids[s:e])) for s, e in edges.reshape(-1, 2)]


def format_conversations(conversations: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """One row per conversation: its formatted ``text``, token ``ids`` and ``loss_mask``.

    Rows hold one turn each: ``conv_id``, ``turn``, ``role``, ``text``.  Turns follow their number, equal
    numbers their role and text.  Null roles and texts are empty; rows without a ``conv_id`` form one
    conversation; repeated rows are repeated turns.  Other columns are ignored and an empty table
    gives no rows.  Conversations stream through sorted partitions, one in memory at a time.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ChatTokenizer(path)
        current, turns, done = None, [], []

        def formatted() -> tuple:
            text, spans = render(turns)
            return (current, text, *tokenizer.encode(text, spans))

        def flush() -> pa.RecordBatch:
            kinds = (pa.int64(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.bool_()))
            columns = [pa.array([row[i] for row in done], kind) for i, kind in enumerate(kinds)]
            done.clear()
            return pa.RecordBatch.from_arrays(columns, ["conv_id", "text", "ids", "loss_mask"])

        for batch in batches:
            for conv_id, role, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if turns and conv_id != current:
                    done.append(formatted())
                    turns = []
                    if len(done) >= 500:
                        yield flush()
                current = conv_id
                turns.append((role or "", text or ""))
        if turns:
            done.append(formatted())
        yield flush()

    turns = conversations.select(F.col("conv_id").cast("long"), "turn", "role", "text").repartition("conv_id")
    ordered = turns.sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
    return ordered.mapInArrow(rows, FORMATTED)


def conversation_digests(formatted: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Checks formatted conversations by reading them back: turns from the text, loss from the tokens."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256

        tokenizer = ChatTokenizer(path)
        for batch in batches:
            out = []
            for row in range(batch.num_rows):
                conv_id, text = batch.column(0)[row].as_py(), batch.column(1)[row].as_py()
                ids = batch.column(2)[row].values.to_numpy()
                mask = batch.column(3)[row].values.to_numpy(zero_copy_only=False)
                turns = read_turns(text)
                loss = "".join(loss_texts(tokenizer, ids, mask))
                digest = sha256("".join(f"{role}\n{said}\n" for role, said in turns).encode()).hexdigest()
                out.append((conv_id, len(turns), digest, len(loss), sha256(loss.encode()).hexdigest(), len(text)))
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = [pa.array([r[i] for r in out], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.mapInArrow(rows, schema)
