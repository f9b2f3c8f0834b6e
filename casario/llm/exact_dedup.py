"""Exact deduplication using a tree merge of sorted digest runs.

Texts are scanned once and hashed. Each partition sorts its digests into runs, which are then merged
over several rounds of binomial exchange. Nodes are numbered in base `radix`. In each round, a node
exchanges data with the nodes whose number differs in one digit: it sends each peer the digest range
for that digit and merges the sorted runs it receives. Each digest range is therefore reduced by its
own merge tree, and no node holds more than its share of the entries.

Each merge outputs one entry per distinct text, with the top-ranked id and the row count. This
handles skew: a text that makes up a third of the corpus still costs only one entry per run.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casario.llm.arrays import map_slices, splitmix64, find_run_starts, to_numpy
from casario.llm.corpus import document_key, select_documents, sanitize_text
from casario.llm.skew import join_salted
from casario.sources.storage import materialize

# Integers are big-endian so that a bytewise sort orders entries by text hash, then best row first.
_ENTRY_DTYPE = np.dtype(
    [
        ("digest", "V32"),
        ("witness", "V16"),
        ("no_id", "u1"),
        ("rank", ">u8"),
        ("row_number", ">i8"),
        ("size", ">i8"),
    ]
)

# XOR masks that map a signed id to an unsigned rank, where the id to keep has the lowest rank.
_RANK_MASKS = {"smallest": np.uint64(1 << 63), "largest": np.uint64((1 << 63) - 1)}

_RUNS_SCHEMA = "node long, run binary"
_GROUPS_SCHEMA = "digest binary, witness binary, keep_id long, keep_row long, size long"


def sha256(data: bytes) -> bytes:
    """Return the SHA-256 digest of `data`. This is the default digest function."""
    return hashlib.sha256(data).digest()


@dataclass(frozen=True)
class ExactDedup:
    """Deduplicates documents whose texts are identical after ASCII lowercasing.

    To guard against hash collisions, entries with equal digests are merged only if their `witness`
    (the text length plus a second, independent hash) also matches. Null texts are treated as empty.
    Exactly one row per group is kept, even if rows are duplicated or share an id. A row with a null
    id is kept only if all ids in its group are null. Empty input produces empty output.
    """

    keep: Literal["smallest", "largest"] = "smallest"
    """Which id to keep from each duplicate group."""
    fan_in: int = 16
    """Maximum number of nodes that exchange runs with each other in one round."""
    entries_per_node: int = 500_000
    """Approximate maximum number of entries held in memory by a single merge."""
    digest: Callable[[bytes], bytes] = sha256
    """Hash function that returns a 32-byte digest of a normalised text."""

    def __post_init__(self) -> None:
        if self.keep not in _RANK_MASKS or self.fan_in < 2:
            raise ValueError(
                "keep must be 'smallest' or 'largest', and fan_in at least 2"
            )

    def mark(self, documents: DataFrame) -> DataFrame:
        """Return one row per document: doc_id, keep_id, group_size, kept and the binary digest."""
        return self._decide(documents).drop("key")

    def drop_copies(self, documents: DataFrame) -> DataFrame:
        """Return the deduplicated documents with all of their original columns."""
        kept_keys = self._decide(documents).where("kept").select("key")
        return select_documents(documents, kept_keys).select("row.*")

    def _decide(self, documents: DataFrame) -> DataFrame:
        # Row numbers distinguish identical rows. Materialize them so they survive executor loss.
        hashed_df = materialize(
            documents.select(
                document_key(), self._hashes(sanitize_text()).alias("hashes")
            ).select(
                "key", "hashes.*", F.monotonically_increasing_id().alias("row_number")
            )
        )
        groups_df = materialize(self._tree_for(hashed_df).groups_of_copies(hashed_df))
        is_unique = F.isnull("size")
        return join_salted(
            hashed_df, groups_df, ["digest", "witness"], ["row_number"], "left"
        ).select(
            "key",
            "key.doc_id",
            F.when(is_unique, F.col("key.doc_id"))
            .otherwise(F.col("keep_id"))
            .alias("keep_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
            (is_unique | (F.col("row_number") == F.col("keep_row"))).alias("kept"),
            "digest",
        )

    def _hashes(self, text: Column) -> Column:
        digest_fn = self.digest

        def hash_slice(texts: pa.Array) -> pa.Array:
            normalised = to_numpy(pc.ascii_lower(texts).cast(pa.binary()))
            digests = [digest_fn(data) for data in normalised]
            checksums = [
                len(data).to_bytes(8, "big") + xxhash.xxh3_64_digest(data)
                for data in normalised
            ]
            columns = [pa.array(values, pa.binary()) for values in (digests, checksums)]
            return pa.StructArray.from_arrays(columns, ["digest", "witness"])

        @F.arrow_udf("digest binary, witness binary")
        def hash_texts(texts: pa.Array) -> pa.Array:
            return map_slices(hash_slice, texts)

        return hash_texts(text)

    def _tree_for(self, hashed_df: DataFrame) -> "_MergeTree":
        num_partitions = int(
            hashed_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_nodes = max(
            math.ceil(hashed_df.count() / self.entries_per_node), num_partitions, 2
        )
        # Use at least two levels so that small inputs follow the same code path as large ones.
        levels = max(math.ceil(math.log(num_nodes, self.fan_in)), 2)
        return _MergeTree(
            math.ceil(num_nodes ** (1 / levels)), levels, _RANK_MASKS[self.keep]
        )


@dataclass(frozen=True)
class _MergeTree:
    """A merge tree that range-partitions digests across `radix ** levels` nodes."""

    radix: int
    levels: int
    rank_mask: np.uint64

    def groups_of_copies(self, hashed_df: DataFrame) -> DataFrame:
        """Return one row per duplicated text, with the row to keep and the group size."""
        leaves = hashed_df.select("digest", "witness", "key.doc_id", "row_number")
        runs = leaves.mapInArrow(self._leaf_runs, _RUNS_SCHEMA)
        for level in range(1, self.levels):
            runs = runs.groupBy("node").applyInArrow(
                self._exchange(level), _RUNS_SCHEMA
            )
        return runs.groupBy("node").applyInArrow(
            lambda runs: self._groups(runs), _GROUPS_SCHEMA
        )

    def _leaf_runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            entries = np.empty(len(batch), _ENTRY_DTYPE)
            for name in ("digest", "witness"):
                entries[name] = np.frombuffer(
                    b"".join(to_numpy(batch[name])), _ENTRY_DTYPE[name]
                )
            entries["no_id"] = to_numpy(batch["doc_id"].is_null())
            entries["rank"] = (
                to_numpy(batch["doc_id"].fill_null(0)).view("u8") ^ self.rank_mask
            )
            entries["row_number"] = to_numpy(batch["row_number"])
            entries["size"] = 1
            node = (
                int(splitmix64(entries["row_number"][:1].astype("u8"))[0])
                % self.radix**self.levels
            )
            yield from self._deal(_merge_runs(entries), node, level=0).to_batches()

    def _exchange(self, level: int) -> Callable[[pa.Table], pa.Table]:
        return lambda runs: self._deal(
            _merge_runs(_deserialize_runs(runs)), runs["node"][0].as_py(), level
        )

    def _deal(self, run: np.ndarray, node: int, level: int) -> pa.Table:
        """Partition a node's run by the digest digit for this level, one part per target node."""
        prefixes = np.ascontiguousarray(run["digest"]).view(">u4")[::8].astype(np.int64)
        final_nodes = (prefixes * self.radix**self.levels) >> 32
        stride = self.radix ** (self.levels - 1 - level)
        target_nodes = (
            node
            + (final_nodes // stride % self.radix - node // stride % self.radix)
            * stride
        )
        starts = find_run_starts(target_nodes)
        parts = [part.tobytes() for part in np.split(run, starts[1:])]
        return pa.table(
            {"node": target_nodes[starts], "run": pa.array(parts, pa.binary())}
        )

    def _groups(self, runs: pa.Table) -> pa.Table:
        merged = _merge_runs(_deserialize_runs(runs))
        groups = merged[merged["size"] > 1]
        keep_ids = (groups["rank"] ^ self.rank_mask).view(np.int64)
        return pa.table(
            {
                "digest": pa.array(groups["digest"].tolist(), pa.binary()),
                "witness": pa.array(groups["witness"].tolist(), pa.binary()),
                "keep_id": pa.array(keep_ids, mask=groups["no_id"] == 1),
                "keep_row": groups["row_number"].astype(np.int64),
                "size": groups["size"].astype(np.int64),
            }
        )


def _deserialize_runs(runs: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(runs["run"].to_pylist()), _ENTRY_DTYPE)


def _merge_runs(entries: np.ndarray) -> np.ndarray:
    """Merge concatenated runs into one, keeping the top-ranked entry per text and summing sizes."""
    # For byte strings, the stable sort is a natural merge sort, so presorted runs are only merged.
    entries = entries[
        np.argsort(entries.view(f"S{_ENTRY_DTYPE.itemsize}"), kind="stable")
    ]
    starts = find_run_starts(entries["digest"], entries["witness"])
    merged = entries[starts]
    merged["size"] = np.add.reduceat(entries["size"], starts)
    return merged
