"""Count the rows in each column of a sparse matrix that is partitioned into row blocks.

Each column is counted in one band, and there are about as many bands as blocks. An all-to-all
exchange would produce a quadratic number of nearly empty messages, so counts are aggregated with a
butterfly all-reduce instead. A sender partitions its columns into a bounded number of ranges, and a
relay sums one range across that many senders and partitions it again. Totals return along the same
route. Every task processes about one block's worth of columns regardless of the number of blocks,
and a column shared by all rows takes only one count per message.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.arrays import lengths_to_offsets, row_sums, find_run_offsets
from tillflow.llm.batches import Columns, map_cogroups, map_groups, pack, spread, unpack

# Partial counts from a ``block`` or relay for one range of bands. Columns are relative to the range.
MESSAGE_SCHEMA = "block int, band int, columns binary, counts binary"


@dataclass(frozen=True)
class Butterfly:
    """A butterfly exchange that routes each count over ``hops`` hops of ``fan_out`` receivers.

    Every block sees the same total, which is 1 only if no other row has the column. Larger totals
    are approximate and used to rank columns by rarity: counts saturate at 255 per message, and
    columns may collide in a slot.
    """

    fan_out: int
    hops: int

    @classmethod
    def between(cls, n_blocks: int, most_receivers: int) -> "Butterfly":
        """Create the exchange with the fewest hops for ``n_blocks`` blocks."""
        if most_receivers < 2:
            raise ValueError("most_receivers must be at least 2")
        hops = max(1, math.ceil(math.log(n_blocks, most_receivers)))
        return cls(min(most_receivers, math.ceil(n_blocks ** (1 / hops))), hops)

    def send(self, block: pa.Scalar, columns: np.ndarray) -> Columns:
        """Build a block's `MESSAGE_SCHEMA` rows from the 64-bit column id of each of its entries."""
        slots, counts = np.unique(self._slots(columns), return_counts=True)
        return _encode_messages(block, slots, counts, self._first_width)

    def replies(self, messages: DataFrame) -> DataFrame:
        """Reply to each message with the totals of its columns that occur in more than one row."""
        return self._replies(messages, self._first_width)

    def totals(self, columns: np.ndarray, replies: pa.Table) -> np.ndarray:
        """Look up the total for each of a block's columns in the replies to that block."""
        return _look_up_totals(self._slots(columns), replies, self._first_width)

    @property
    def _bands(self) -> int:
        return self.fan_out**self.hops

    @property
    def _first_width(self) -> int:
        return self._bands // self.fan_out

    def _slots(self, columns: np.ndarray) -> np.ndarray:
        """Map each column id to a counter slot: its band, followed by the id's low 32 bits."""
        bands = ((columns >> 32) * np.uint64(self._bands)) >> 32
        return (bands << 32 | columns & 0xFFFFFFFF).view(np.int64)

    def _replies(self, messages: DataFrame, width: int) -> DataFrame:
        """Recursively compute the replies to messages that each cover ``width`` bands."""
        if width == 1:
            return map_groups(
                spread(messages, self._bands, "band"),
                ["band"],
                _aggregate_totals,
                MESSAGE_SCHEMA,
            )
        keys = ["relay", "range"]
        next_width = width // self.fan_out
        message_keys = {
            "relay": F.expr(f"int(block div {self.fan_out})"),
            "range": F.col("band"),
        }
        relay_inputs = spread(messages.withColumns(message_keys), self._bands, *keys)
        partial_counts = map_groups(
            relay_inputs,
            keys,
            partial(_aggregate_partial_counts, width, next_width),
            MESSAGE_SCHEMA,
        )
        reply_keys = {
            "relay": F.col("block"),
            "range": F.expr(f"int(band div {self.fan_out})"),
        }
        replies = spread(
            self._replies(partial_counts, next_width).withColumns(reply_keys),
            self._bands,
            *keys,
        )
        return map_cogroups(
            relay_inputs,
            replies,
            keys,
            partial(_propagate_totals, width, next_width),
            MESSAGE_SCHEMA,
        )


def _column_dtype(width: int) -> str:
    return "<u4" if width == 1 else "<i8"


def _encode_messages(
    sender: pa.Scalar, slots: np.ndarray, counts: np.ndarray, width: int
) -> Columns:
    range_ids, columns = np.divmod(slots, width << 32)
    offsets = find_run_offsets(range_ids)
    return (
        pa.repeat(sender, len(offsets) - 1),
        range_ids[offsets[:-1]],
        pack(columns.astype(_column_dtype(width)), offsets),
        pack(counts.clip(max=255).astype(np.uint8), offsets),
    )


def _decode_slots(messages: pa.Table, width: int) -> np.ndarray:
    columns, offsets = unpack(messages["columns"], _column_dtype(width))
    range_starts = messages["band"].to_numpy().astype(np.int64) * (width << 32)
    return np.repeat(range_starts, np.diff(offsets)) + columns


def _aggregate_partial_counts(width: int, narrower: int, messages: pa.Table) -> Columns:
    slots = _decode_slots(messages, width)
    order = np.argsort(slots, kind="stable")
    run_offsets = find_run_offsets(slots[order])
    counts = row_sums(unpack(messages["counts"])[0][order], run_offsets)
    return _encode_messages(
        messages["relay"][0], slots[order[run_offsets[:-1]]], counts, narrower
    )


def _aggregate_totals(messages: pa.Table) -> Columns:
    columns, _ = unpack(messages["columns"], "<u4")
    keys = np.sort(
        columns.astype(np.uint64) << 32 | np.arange(len(columns), dtype=np.uint64)
    )
    order = keys.astype(np.uint32)
    run_offsets = find_run_offsets(keys >> 32)
    totals = np.empty(len(columns), "<u4")
    sums = row_sums(unpack(messages["counts"])[0][order], run_offsets).clip(
        max=2**32 - 1
    )
    totals[order] = np.repeat(sums, np.diff(run_offsets))
    return _build_replies(messages, totals, 1)


def _propagate_totals(
    width: int, narrower: int, messages: pa.Table, replies: pa.Table
) -> Columns:
    return _build_replies(
        messages,
        _look_up_totals(_decode_slots(messages, width), replies, narrower),
        width,
    )


def _build_replies(messages: pa.Table, totals: np.ndarray, width: int) -> Columns:
    columns, offsets = unpack(messages["columns"], _column_dtype(width))
    is_shared = totals > 1
    offsets = lengths_to_offsets(row_sums(is_shared, offsets))
    routing_keys = messages["block"], messages["band"]
    return (
        *routing_keys,
        pack(columns[is_shared], offsets),
        pack(totals[is_shared], offsets),
    )


def _look_up_totals(slots: np.ndarray, replies: pa.Table, width: int) -> np.ndarray:
    indices = (
        pc.index_in(slots, pa.array(_decode_slots(replies, width)))
        .fill_null(-1)
        .to_numpy()
    )
    return np.append(unpack(replies["counts"], "<u4")[0], np.uint32(1))[indices]
