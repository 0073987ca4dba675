"""Pack documents into fixed-length training sequences, splitting only those that are too long.

Pieces are sorted by length and assigned round-robin to shards of bounded size, so every shard has
the length distribution of the whole corpus. Each shard is packed by an island-model genetic
algorithm. An epoch is one Spark stage, whose shuffle migrates each island's best packings to the
next island in the ring.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm.arrays import (
    find_run_offsets,
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    row_numbers,
    to_lists,
)
from wordtide.llm.bin_evolution import Island
from wordtide.llm.chunk_cache import ENCODE_BATCH_BYTES
from wordtide.llm.rows import texts_by_id
from wordtide.llm.tasks import (
    Batches,
    Columns,
    iter_groups,
    map_partitions,
    text_batches,
)
from wordtide.llm.tokenizing import checksums, load_encoder
from wordtide.operators.ranking import with_row_numbers
from wordtide.session import materialize

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_ISLANDS_SCHEMA = "island long, first_rank long, lengths binary, packings array<binary>"


@dataclass(frozen=True)
class EvolutionOptions:
    """Genetic algorithm settings. Results are deterministic for the same pieces and settings."""

    shard_size: int = 16_384
    islands: int = 4
    epochs: int = 3
    generations: int = 12
    population: int = 6
    migrants: int = 2
    seed: int = 0


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    keep_ids: bool = False,
    evolution: EvolutionOptions = EvolutionOptions(),
) -> DataFrame:
    """Tokenize each document, append `end_id`, and bin-pack the token ids into sequences.

    A document longer than `capacity` tokens is split into full-length pieces, except that the first
    may be shorter. Returns one row per piece: `doc_id`, `piece`, `start` in the document, `length`,
    `ids_crc32`, `sequence_id`, `offset` in the sequence and, with `keep_ids`, `ids`.

    Null text is treated as empty and yields only `end_id`. Rows with a null `doc_id` are dropped,
    duplicate ids keep the greatest text, and other columns are ignored. Pieces of equal length are
    assigned in `doc_id` order. Empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    encode_and_split = partial(
        _encode_and_split, tokenizer_path, end_id, capacity, keep_ids
    )
    schema = f"{_PIECES_SCHEMA}, ids array<int>" if keep_ids else _PIECES_SCHEMA
    pieces = materialize(
        map_partitions(texts_by_id(docs), encode_and_split, schema), "pieces"
    )
    packed = place_pieces(pieces.drop("ids"), capacity, evolution)
    if not keep_ids:
        return packed
    return packed.join(pieces.select("doc_id", "piece", "ids"), ["doc_id", "piece"])


def place_pieces(
    pieces: DataFrame, capacity: int, evolution: EvolutionOptions = EvolutionOptions()
) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each piece.

    `(doc_id, piece)` must be unique, and `length` must not exceed `capacity`.
    """
    ranked = with_row_numbers(
        pieces, [F.desc("length"), "doc_id", "piece"], "rank", after=-1
    )
    is_full = F.col("length") == capacity
    full_pieces = ranked.filter(is_full).withColumns(
        {"sequence_id": F.col("rank"), "offset": F.lit(0)}
    )
    short_pieces = ranked.filter(~is_full)

    n_shards = max(1, math.ceil(short_pieces.count() / evolution.shard_size))
    search = _IslandSearch(capacity, n_shards, evolution)
    first_island = F.col("rank") % n_shards * evolution.islands
    rows = search.gather(
        short_pieces.select(first_island.alias("island"), "rank", "length")
    )
    rows = map_partitions(rows, search.settle_islands, _ISLANDS_SCHEMA)
    for epoch in range(evolution.epochs):
        rows = map_partitions(
            search.gather(rows), partial(search.run_epoch, epoch), _ISLANDS_SCHEMA
        )
    schema = "rank long, sequence_id long, offset long"
    assignments = map_partitions(search.gather(rows), search.read_winners, schema)
    packed = short_pieces.join(assignments, "rank").unionByName(full_pieces)
    return packed.select(*pieces.columns, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build `(sequence_id, ids, doc_ids, offsets)` rows from pieces packed with `keep_ids`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.flatten("pieces.ids").alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _encode_and_split(
    tokenizer_path: str, end_id: int, capacity: int, keep_ids: bool, batches: Batches
) -> Iterator[Columns]:
    for batch in text_batches(batches, ENCODE_BATCH_BYTES):
        ids, offsets = from_lists(
            load_encoder(tokenizer_path).encode(batch["text"], end_id)
        )
        n_pieces = -(-np.diff(offsets) // capacity)
        doc_idx = row_numbers(n_pieces)
        piece_idx = concat_ranges(0, n_pieces)
        bounds = np.append(
            0, offsets[doc_idx + 1] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
        )
        doc_ids = batch["doc_id"].to_numpy()[doc_idx]
        columns = [
            doc_ids,
            piece_idx,
            bounds[:-1] - offsets[doc_idx],
            np.diff(bounds),
            checksums(ids, bounds),
        ]
        yield [*columns, to_lists(ids, bounds)] if keep_ids else columns


@dataclass(frozen=True)
class _IslandSearch:
    """Stages of the island-model search. Island ids for shard `s` start at `s * islands`."""

    capacity: int
    n_shards: int
    evolution: EvolutionOptions

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition islands evenly. They are so small that Spark would otherwise coalesce them."""
        max_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_tasks = min(self.n_shards * self.evolution.islands, max_partitions)
        shard = F.expr(f"island div {self.evolution.islands}")
        partition_key = F.col("island") % self.evolution.islands * self.n_shards + shard
        partitioned = rows.repartitionById(
            n_tasks, (partition_key % n_tasks).cast("int")
        )
        return partitioned.sortWithinPartitions("island")

    def settle_islands(self, batches: Batches) -> Iterator[Columns]:
        n_islands = self.evolution.islands
        for shard in iter_groups(batches, "island"):
            shard = shard.sort_by("rank")
            lengths = shard["length"].to_numpy().astype(np.int32).tobytes()
            row = shard["rank"][0].as_py(), lengths, []
            island_ids = shard["island"][0].as_py() + np.arange(n_islands)
            yield island_ids, *([value] * n_islands for value in row)

    def run_epoch(self, epoch: int, batches: Batches) -> Iterator[Columns]:
        settings = self.evolution
        for island_rows in iter_groups(batches, "island"):
            island_id, first_rank, lengths, packings = _deserialize_island(island_rows)
            island = Island(lengths, self.capacity, (settings.seed, island_id, epoch))
            packings = packings or island.founders(settings.population)
            evolved = island.evolve(packings, settings.population, settings.generations)
            evolved = [packing.tobytes() for packing in evolved]

            first_island = island_id - island_id % settings.islands
            if epoch == settings.epochs - 1:
                outputs = [(first_island, evolved[:1])]
            else:
                next_island = first_island + (island_id + 1) % settings.islands
                outputs = [
                    (island_id, evolved),
                    (next_island, evolved[: settings.migrants]),
                ]
            for destination, payloads in outputs:
                yield [destination], [first_rank], [lengths.tobytes()], [payloads]

    def read_winners(self, batches: Batches) -> Iterator[Columns]:
        """Yield `(rank, sequence_id, offset)` from each shard's best packing.

        A sequence's id is the rank of its longest piece, which is placed first.
        """
        for island_rows in iter_groups(batches, "island"):
            island_id, first_rank, lengths, packings = _deserialize_island(island_rows)
            (best_packing,) = Island(lengths, self.capacity, (island_id,)).fittest(
                packings, 1
            )
            order = np.argsort(best_packing, kind="stable")
            ranks = first_rank + order * self.n_shards
            offsets = lengths_to_offsets(lengths[order])[:-1]
            bin_offsets = find_run_offsets(best_packing[order])
            bin_starts = np.repeat(bin_offsets[:-1], np.diff(bin_offsets))
            yield ranks, ranks[bin_starts], offsets - offsets[bin_starts]


def _deserialize_island(
    rows: pa.RecordBatch,
) -> tuple[int, int, np.ndarray, list[np.ndarray]]:
    island_id, first_rank, lengths = (column[0].as_py() for column in rows.columns[:3])
    packings = [
        np.frombuffer(payload, np.int32)
        for payload in rows["packings"].flatten().to_pylist()
    ]
    return island_id, first_rank, np.frombuffer(lengths, np.int32), packings
