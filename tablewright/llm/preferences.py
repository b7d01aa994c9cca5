"""Format pairs of chosen and rejected conversations for preference training.

The common prefix of turns becomes the prompt. The remaining turns become two completions, each with a loss mask
that selects the assistant's text and its end-of-turn token.
"""

import os
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tablewright.functions.columns import require_columns
from tablewright.llm.support.parcels import Batches, map_batches
from tablewright.operators.joins import join_lookup
from tablewright.operators.partitioning import choose_shuffle_partitions
from tablewright.sources.scratch import checkpoint

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
BYTES_PER_PART = 4 * 2**20

_BYTES_PER_TURN = 64
_TOKENS_PER_BATCH = 500_000
_SIDES = ("chosen", "rejected")
_PAIRS_SCHEMA = """conv_id bigint, part bigint, status string, n_prompt_turns bigint,
    prompt string, chosen string, rejected string, prompt_ids array<int>,
    chosen_ids array<int>, chosen_mask array<boolean>, rejected_ids array<int>, rejected_mask array<boolean>"""


@dataclass(frozen=True)
class ChatTemplate:
    """The turn format: ``start``, the role, a newline, the text, ``end`` and a newline (ChatML by default)."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"


class RenderedTurns(NamedTuple):
    """The rendered text, token ids and loss mask of a sequence of turns."""

    text: str
    ids: np.ndarray
    mask: np.ndarray


class ChatRenderer:
    """Renders and tokenizes turns. The start and end markers are special tokens that input text cannot inject."""

    def __init__(self, tokenizer_json: str, template: ChatTemplate):
        self.template = template
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.add_special_tokens([template.start, template.end])
        self.tokenizer.encode_special_tokens = True
        self._start, self._end = map(
            self.tokenizer.token_to_id, (template.start, template.end)
        )
        self._line_feed = self._encode("\n")

    def render(self, turns: Sequence[Mapping[str, str]]) -> RenderedTurns:
        """Render turns with ``role`` and ``text``. Segments are encoded separately, so no token spans a mask boundary."""
        texts, ids, mask = [], [], []
        for turn in turns:
            header = [self._start, *self._encode(f"{turn['role']}\n")]
            body = [*self._encode(turn["text"]), self._end]
            is_trained_role = turn["role"] == self.template.trained_role
            texts.append(
                f"{self.template.start}{turn['role']}\n{turn['text']}{self.template.end}\n"
            )
            ids += header + body + self._line_feed
            mask += (
                [False] * len(header)
                + [is_trained_role] * len(body)
                + [False] * len(self._line_feed)
            )
        return RenderedTurns(
            "".join(texts), np.array(ids, np.int32), np.array(mask, bool)
        )

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    tokenizer_file: str | None = None,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Build preference pairs from two tables of ``conv_id``, ``turn``, ``role`` and ``text``, matched on ``conv_id``.

    The prompt ends before the first turn number that differs in role or text, or that exists on only one side.
    ``tokenizer_file`` is a ``tokenizers`` JSON file, by default loaded from the ``TOKENIZER_DIR`` directory.

    Rows with a null ``conv_id`` or ``turn`` are dropped. A null text becomes empty and a null role becomes the
    template's ``unknown_role``. Duplicate rows count once, and distinct rows with the same turn number are ordered by
    role and text. Other columns are dropped, and empty inputs give an empty result. Nothing is truncated: a pair larger
    than ``BYTES_PER_PART`` is split into several rows, whose texts and arrays can be concatenated in ``part`` order.

    Returns per pair: conv_id, part, n_prompt_turns; prompt, chosen and rejected as text and as ``*_ids``; chosen_mask
    and rejected_mask; and status, which is 'identical' if the two never differ, 'incomplete' if a completion has no
    turn from the trained role, and 'ok' otherwise.
    """
    spark = chosen.sparkSession
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(_PAIRS_SCHEMA))

    def render_batches(batches: Batches) -> Batches:
        buffer, n_tokens = [], 0
        for pair in _render_pairs(batches, tokenizer_json.value, template):
            buffer.append(pair)
            n_tokens += sum(
                len(pair[f"{section}_ids"]) for section in ("prompt", *_SIDES)
            )
            if n_tokens >= _TOKENS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, n_tokens = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    turns = _normalise_turns(chosen, "chosen", template).union(
        _normalise_turns(rejected, "rejected", template)
    )
    return _collect_sections(
        turns, checkpoint(_find_divergences(turns, template))
    ).transform(map_batches, render_batches, _PAIRS_SCHEMA)


def _normalise_turns(
    conversations: DataFrame, side: str, template: ChatTemplate
) -> DataFrame:
    require_columns(conversations, ["conv_id", "turn", "role", "text"])
    return conversations.select(
        col("conv_id").cast("bigint"),
        col("turn").cast("bigint"),
        coalesce("role", lit(template.unknown_role)).alias("role"),
        coalesce("text", lit("")).alias("text"),
        *(lit(name == side).alias(f"in_{name}") for name in _SIDES),
    ).dropna(subset=["conv_id", "turn"])


def _aggregate_side_flags() -> list[Column]:
    return [bool_or(f"in_{side}").alias(f"in_{side}") for side in _SIDES]


def _find_divergences(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compare text hashes to find each pair's first differing turn (``diverges``), status and turns per part."""
    turn = col("turn")
    is_trained_role = col("role") == template.trained_role
    size = (octet_length("text") + _BYTES_PER_TURN).alias("size")
    pairs = (
        turns.groupBy("conv_id", "turn", "role", sha2("text", 256), size)
        .agg(*_aggregate_side_flags())
        .groupBy("conv_id")
        .agg(
            F.min(when(col("in_chosen") != col("in_rejected"), turn)).alias("diverges"),
            *(
                F.max(when(col(f"in_{side}") & is_trained_role, turn)).alias(
                    f"last_{side}"
                )
                for side in _SIDES
            ),
            F.min(turn).alias("first_turn"),
            (
                (F.max(turn) + 1.0 - F.min(turn)) / ceil(F.sum("size") / BYTES_PER_PART)
            ).alias("turns_per_part"),
        )
    )
    divergence_turn = col("diverges")
    is_complete = (col("last_chosen") >= divergence_turn) & (
        col("last_rejected") >= divergence_turn
    )
    status = (
        when(divergence_turn.isNull(), "identical")
        .when(is_complete, "ok")
        .otherwise("incomplete")
    )
    return pairs.select(
        "conv_id",
        divergence_turn,
        status.alias("status"),
        "first_turn",
        "turns_per_part",
    )


def _collect_sections(turns: DataFrame, divergences: DataFrame) -> DataFrame:
    """Collect the sorted turns of the prompt and both completions for each part of a pair."""
    in_prompt = coalesce(col("turn") < col("diverges"), lit(True))
    part = floor(
        try_divide(col("turn").cast("double") - col("first_turn"), "turns_per_part")
    )

    def collect_turns(condition: Column) -> Column:
        return sort_array(collect_list(when(condition, struct("turn", "role", "text"))))

    return (
        join_lookup(
            turns.groupBy("conv_id", "turn", "role", "text").agg(
                *_aggregate_side_flags()
            ),
            divergences,
            ["conv_id"],
        )
        .withColumn("part", zeroifnull(part))
        .repartition(choose_shuffle_partitions(turns.sparkSession), "conv_id", "part")
        .groupBy("conv_id", "part", "status")
        .agg(
            collect_turns(in_prompt).alias("prompt"),
            *(
                collect_turns(~in_prompt & col(f"in_{side}")).alias(side)
                for side in _SIDES
            ),
        )
    )


def _render_pairs(
    batches: Batches, tokenizer_json: str, template: ChatTemplate
) -> Iterator[dict]:
    renderer = None
    for batch in batches:
        renderer = renderer or ChatRenderer(tokenizer_json, template)
        for row in batch.to_struct_array():
            pair = row.as_py()
            pair["n_prompt_turns"] = len(pair["prompt"])
            for section in ("prompt", *_SIDES):
                pair[section], pair[f"{section}_ids"], pair[f"{section}_mask"] = (
                    renderer.render(pair[section])
                )
            yield pair
