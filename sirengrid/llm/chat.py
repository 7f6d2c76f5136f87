"""Format conversations for training, with a loss mask on what assistants say.

A conversation is rendered as its turns in order, each as
``<|role|>ROLE<|text|>TEXT<|end|>``.  Roles and texts may hold anything, also
these control strings: every ``<|`` in them gets one more bar, so that it can
no longer start a control string, and reading takes the bar away again.

A rendering is encoded once, with character offsets.  The three control strings
are single tokens, so no token reaches over the edge of a text.  The mask comes
from two sorted lists, the spans of assistant texts and the spans of tokens, by
binary search.

Conversations of any length are safe: rows are range-partitioned by
conversation and turn, so that a very long conversation spreads over several
tasks, and are rendered in blocks of whole turns.  As blocks end between control
strings, their tokens are those of the whole conversation.

Null roles and texts are empty; turns with the same number follow by role and
text, null turn numbers come first, and repeated rows are repeated turns.  Rows
with a null conversation id form one conversation.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, processors

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"
VOCABULARY_FILE = "byte_bpe_50k.json"
BLOCK_CHARS = 1_000_000

_TURN = re.compile(r"<\|role\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)

_BLOCK_SCHEMA = (
    "conv_id {id}, part int, block int, formatted string, input_ids array<int>, "
    "token_start array<int>, token_end array<int>, loss_mask array<boolean>"
)


def escape(text: str) -> str:
    return text.replace("<|", "<||")


def unescape(text: str) -> str:
    return text.replace("<||", "<|")


@lru_cache(maxsize=2)
def _tokenizer(vocabulary: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.add_special_tokens([ROLE, TEXT, END])
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    return tokenizer


def render(turns: Iterable[tuple[str, str]], trained_role: str) -> tuple[str, list[int], list[int]]:
    """The rendering of some turns, and where the texts to be learnt start and end in it."""
    parts, starts, ends, at = [], [], [], 0
    for role, text in turns:
        head, body = f"{ROLE}{escape(role)}{TEXT}", escape(text)
        if role == trained_role:
            starts.append(at + len(head))
            ends.append(at + len(head) + len(body))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), starts, ends


def mask_tokens(token_start: np.ndarray, token_end: np.ndarray, starts: list[int], ends: list[int]) -> np.ndarray:
    """Which tokens lie in a span; both lists are sorted, and spans don't overlap."""
    if not starts:
        return np.zeros(len(token_start), dtype=bool)
    span = np.searchsorted(starts, token_start, side="right") - 1
    return (span >= 0) & (token_end <= np.asarray(ends)[span])


def format_conversations(turns: DataFrame, vocabulary: str, trained_role: str = "assistant", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Render and encode conversations (``conv_id``, ``turn``, ``role``, ``text``).

    Returns rows that follow each other by (``conv_id``, ``part``, ``block``);
    nearly every conversation is one row.  Offsets count from the row's start.
    ``vocabulary`` is the content of a ``tokenizers`` JSON file.
    """
    columns = ["conv_id", "turn", "role", "text"]
    ordered = (
        turns.select("conv_id", "turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
        .repartitionByRange(*columns)
        .sortWithinPartitions(*columns)
        .select("*", F.spark_partition_id().alias("part"))
    )

    def encode(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(vocabulary)

        def block_row(key, part, block, own):
            text, starts, ends = render(own, trained_role)
            found = tokenizer.encode(text, add_special_tokens=False)
            offsets = np.array(found.offsets, dtype=np.int32).reshape(-1, 2)
            mask = mask_tokens(offsets[:, 0], offsets[:, 1], starts, ends)
            return (key, part, block, text, found.ids, offsets[:, 0], offsets[:, 1], mask)

        names = ["conv_id", "part", "block", "formatted", "input_ids", "token_start", "token_end", "loss_mask"]
        key, part, block, own, chars, out, held = None, 0, 0, [], 0, [], 0
        for frame in rows:
            ids = frame["conv_id"].astype(object).where(frame["conv_id"].notna(), None)
            for new, part, role, text in zip(ids, frame["part"], frame["role"], frame["text"]):
                if own and (new != key or chars >= block_chars):
                    out.append(block_row(key, part, block, own))
                    held += chars
                    block, own, chars = (block + 1 if new == key else 0), [], 0
                    if held >= block_chars:
                        yield pd.DataFrame(out, columns=names)
                        out, held = [], 0
                key = new
                own.append((role, text))
                chars += len(role) + len(text) + 24
        if own:
            out.append(block_row(key, part, block, own))
        if out:
            yield pd.DataFrame(out, columns=names)

    kind = turns.schema["conv_id"].dataType.simpleString()
    return ordered.mapInPandas(encode, _BLOCK_SCHEMA.format(id=kind))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a rendering."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def read_loss_texts(formatted: str, start: np.ndarray, end: np.ndarray, mask: np.ndarray) -> list[str]:
    """The texts under the mask, one for each run of masked tokens."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.asarray(mask, dtype=np.int8), [0]])))
    return [unescape(formatted[start[a] : end[b - 1]]) for a, b in zip(edges[::2], edges[1::2])]


def conversation_digests(blocks: DataFrame) -> DataFrame:
    """Read formatted conversations back: one row each, with its number of turns,
    digests of all turns and of the text under the loss mask, and their lengths.

    A digest has to see a conversation in order, so its blocks meet in one task;
    they stream through it and are never held together.
    """
    columns = ["conv_id", "part", "block", "formatted", "token_start", "token_end", "loss_mask"]
    ordered = blocks.select(columns).repartition("conv_id").sortWithinPartitions("conv_id", "part", "block")

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        key, state, rows = None, None, []

        def result():
            n, turns, loss_chars, loss, chars = state
            return (key, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars)

        for frame in frames:
            ids = frame["conv_id"].astype(object).where(frame["conv_id"].notna(), None)
            for new, text, start, end, mask in zip(ids, *(frame[c] for c in columns[3:])):
                if state is None or new != key:
                    if state is not None:
                        rows.append(result())
                    key, state = new, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in read_turns(text):
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode())
                for learnt in read_loss_texts(text, start, end, mask):
                    state[2] += len(learnt)
                    state[3].update(learnt.encode())
                state[4] += len(text)
            if rows:
                yield pd.DataFrame(rows, columns=names)
                rows = []
        if state is not None:
            yield pd.DataFrame([result()], columns=names)

    kind = blocks.schema["conv_id"].dataType.simpleString()
    return ordered.mapInPandas(
        digest,
        f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


def read_vocabulary(tokenizer_dir: str | None = None) -> str:
    """The tokenizer's JSON file, read where the job is planned."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()
