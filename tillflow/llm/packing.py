"""Bin-pack documents into as few training sequences as possible, splitting only oversized ones.

Chunks are hash-partitioned into shards of bounded size. Each shard is packed by an island-model
genetic algorithm, with islands evolving independently in Spark tasks. Between epochs, a shuffle
migrates each island's best packing to the next island in a ring. Islands shuffle only chunk
lengths, never the tokens.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.arrays import lengths_to_offsets, offsets_to_row_indices, ranges
from tillflow.llm.batches import (
    Columns,
    map_batches,
    map_groups,
    pack,
    compute_shard_count,
    split_batches,
    spread,
)
from tillflow.llm.bin_evolution import Island
from tillflow.llm.documents import select_keyed_texts
from tillflow.llm.subwords import get_encoder
from tillflow.operators.layout import materialize

SEQUENCE_LENGTH = 4096

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_ISLAND_SCHEMA = (
    "shard long, island int, sizes array<int>, population array<binary>, cost double"
)
_ITEM_SCHEMA = "number long, size int, sequence_id long"
_READ_BATCH_BYTES = 2 * 2**20
_ISLANDS_PER_TASK = 16


@dataclass(frozen=True)
class EvolutionConfig:
    """Per-shard genetic algorithm settings. ``children`` is the offspring per island per epoch."""

    shard_pieces: int = 8192
    islands: int = 3
    population: int = 6
    epochs: int = 3
    children: int = 40


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = 1,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and split into chunks of at most ``capacity`` ids.

    Returns ``doc_id``, ``piece`` (the zero-based chunk index), ``start``, ``length`` and ``ids``
    (little-endian uint32). Null or empty text produces only ``end_id``. Duplicate rows each produce
    their own chunks.
    """
    chunk_fn = partial(
        _chunk_batches,
        Path(tokenizer_path).read_text(encoding="utf-8"),
        capacity,
        end_id,
    )
    return map_batches(
        select_keyed_texts(docs).select("doc_id", "text"), chunk_fn, _CHUNK_SCHEMA
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    effort: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Bin-pack chunks by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset``.

    Existing columns with those two names are overwritten; all rows and other columns are preserved.
    Every length must be between 1 and ``capacity``. No shard uses more sequences than best-fit
    decreasing would. Sequence ids are not consecutive.
    """
    rows = chunks.select(
        F.monotonically_increasing_id().alias("number"),
        F.col("length").cast("int").alias("size"),
        F.struct("*").alias("piece"),
    )
    rows, size = materialize(rows), F.col("size")
    is_valid = F.coalesce(size.between(1, capacity), F.lit(False))
    n_partial, n_invalid = rows.agg(
        F.count_if(size < capacity), F.count_if(~is_valid)
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have no length between 1 and {capacity}")
    assignments = _assign_sequences(
        rows.where(size < capacity), n_partial, capacity, effort
    )
    assigned = rows.join(materialize(assignments), "number", "left")
    # A full-length chunk gets its own sequence, with a negative id.
    chunk = F.col("piece").withField(
        "sequence_id", F.coalesce("sequence_id", -1 - F.col("number"))
    )
    chunk = chunk.withField("offset", F.coalesce("offset", F.lit(0)))
    return assigned.select(chunk.alias("piece")).select("piece.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks per ``sequence_id`` into ``ids``, ``doc_ids`` and ``offsets``."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            chunks["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        chunks["doc_id"].alias("doc_ids"),
        chunks["offset"].alias("offsets"),
    )


def _assign_sequences(
    rows: DataFrame, n_chunks: int, capacity: int, effort: EvolutionConfig
) -> DataFrame:
    n_shards = max(1, -(-n_chunks // effort.shard_pieces))
    shards = rows.groupBy(F.pmod(F.xxhash64("number"), n_shards).alias("shard")).agg(
        F.sort_array(F.collect_list(F.struct("size", "number"))).alias("items")
    )
    islands = shards.select(
        "shard",
        F.explode(F.sequence(F.lit(0), F.lit(effort.islands - 1))).alias("island"),
        F.col("items.size").alias("sizes"),
        F.array().cast("array<binary>").alias("population"),
    )
    n_tasks = compute_shard_count(rows, n_shards * effort.islands, _ISLANDS_PER_TASK)
    for epoch in range(effort.epochs):
        migrated = _migrate(islands, effort.islands) if epoch else islands
        evolve_fn = partial(_evolve_island, capacity, effort, epoch)
        keys = ["shard", "island"]
        islands = map_groups(
            spread(migrated, n_tasks, *keys), keys, evolve_fn, _ISLAND_SCHEMA
        )
    elite = F.struct("cost", F.col("population")[0].alias("packing"))
    best_packings = islands.groupBy("shard").agg(
        F.min(elite)["packing"].alias("packing")
    )
    items = map_batches(shards.join(best_packings, "shard"), _bins, _ITEM_SCHEMA)
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        F.desc("size"), "number"
    )
    offset = F.sum("size").over(sequence_window) - F.col("size")
    return items.select("number", "sequence_id", offset.alias("offset"))


def _migrate(islands: DataFrame, n_islands: int) -> DataFrame:
    """Keep each island's population and copy its best packing to the next island in the ring."""
    local_population = F.struct("island", "population")
    migrant = F.struct(
        ((F.col("island") + 1) % n_islands).alias("island"),
        F.slice("population", 1, 1).alias("population"),
    )
    return islands.select(
        "shard", "sizes", F.inline(F.array(local_population, migrant))
    )


def _evolve_island(
    capacity: int, effort: EvolutionConfig, epoch: int, rows: pa.Table
) -> Columns:
    shard_id = rows["shard"][0].as_py()
    island_id = rows["island"][0].as_py()
    sizes = rows["sizes"][0].values.to_numpy()
    island = Island(sizes, capacity, seed=[shard_id, island_id, epoch])
    # Sort so that task retries are deterministic regardless of input row order.
    genomes = sorted(genome for row in rows["population"].to_pylist() for genome in row)
    population = [np.frombuffer(genome, np.int32) for genome in genomes]
    population = population or island.founders(effort.population)
    population = island.evolve(population, effort.population, effort.children)
    genomes = [packing.tobytes() for packing in population]
    return [shard_id], [island_id], [sizes], [genomes], [island.cost(population[0])]


def _bins(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for shard_id, items, packing in zip(
            batch["shard"], batch["items"], batch["packing"]
        ):
            bin_ids = np.frombuffer(packing.as_py(), np.int32).astype(np.int64)
            sizes, chunk_ids = items.values.flatten()
            yield chunk_ids, sizes, (shard_id.as_py() << 32) + bin_ids


def _chunk_batches(
    definition: str, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in split_batches(batches, "text", _READ_BATCH_BYTES):
        ids, offsets = get_encoder(definition).encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        token_counts = np.diff(offsets) + 1
        chunk_counts = -(-token_counts // capacity)
        rows = offsets_to_row_indices(lengths_to_offsets(chunk_counts))
        chunk_indices = ranges(0, chunk_counts)
        starts = chunk_indices * capacity
        lengths = np.minimum(token_counts[rows] - starts, capacity)
        yield batch["doc_id"].take(rows), chunk_indices, starts, lengths, pack(
            ids, lengths_to_offsets(lengths)
        )
