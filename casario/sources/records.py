"""Split CSV files into records in parallel, even when quoted fields contain line breaks.

Spark splits a file into blocks at line endings, but a task cannot tell whether its block starts
inside a quoted field. A first pass therefore computes each block's effect on the quote state, and
composing these gives the state at the start of every block. In the second pass each task assembles
its lines into records. Only the few records that span blocks or batches are merged afterwards.
"""

import sys
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casario.errors import InputError
from casario.functions.charsets import LATIN_1
from casario.functions.fields import has_unclosed_quote

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RECORD_SCHEMA = (
    "record string, is_header boolean, opens boolean, closes boolean, file long, block long,"
    " number long"
)


def read_records(spark: SparkSession, path: str, charset: str) -> DataFrame:
    """Read each raw `record`, including its line ending, along with an `is_header` flag.

    Any mix of LF, CRLF and CR terminates records, and blank lines between records are skipped. A
    row with a non-null `part` is only a fragment of a record; see `merge_record_fragments`.
    """
    text_df = spark.read.text(path, lineSep="\n")
    quote_flips = _find_quote_state_flips(
        _split_lines(text_df.where(F.col("value").contains('"')), charset), path
    )
    records = _split_lines(text_df, charset).mapInArrow(
        lambda batches: _assemble_records(batches, quote_flips), _RECORD_SCHEMA
    )
    fragment_info = F.when(
        ~(F.col("opens") & F.col("closes")),
        F.struct("file", "block", "number", "opens"),
    )
    return records.select("record", "is_header", fragment_info.alias("part"))


def merge_record_fragments(fragments: DataFrame) -> DataFrame:
    """Merge the fragments returned by `read_records` into complete records."""
    # Each file's window partition stays small: it holds only the rows at block boundaries.
    record_index = F.count_if("part.opens").over(
        Window.partitionBy("part.file").orderBy("part")
    )
    sorted_fragments = F.array_sort(F.collect_list(F.struct("part", "record")))
    return (
        fragments.withColumn("opened", record_index)
        .groupBy("part.file", "opened")
        .agg(
            F.array_join(sorted_fragments.record, "").alias("record"),
            F.max("is_header").alias("is_header"),
        )
        .select(
            "record",
            "is_header",
            F.lit(None).cast(fragments.schema["part"].dataType).alias("part"),
        )
    )


def _split_lines(text_df: DataFrame, charset: str) -> DataFrame:
    """Return each line with its ending and, per starting state, whether it ends inside quotes."""
    value, line = F.col("value"), F.col("line")
    decoded = F.decode(value.cast("binary"), LATIN_1) if charset == LATIN_1 else value
    terminated = F.concat(value, F.lit("\n"))
    has_bare_cr = F.rtrim(value, F.lit("\r")).contains("\r")
    lines = F.when(has_bare_cr, F.split(terminated, r"(?<=\r)(?!\n)")).otherwise(
        F.array(terminated)
    )
    stays_in_quotes = ~line.contains('"') | has_unclosed_quote(
        F.concat(F.lit('"'), line)
    )
    return (
        text_df.select(
            F.xxhash64("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.make_valid_utf8(decoded).alias("value"),
        )
        .select("file", "block", F.explode_outer(lines).alias("line"))
        .withColumn("from_outside", has_unclosed_quote(line))
        .withColumn("from_inside", stays_in_quotes)
    )


def _find_quote_state_flips(lines: DataFrame, path: str) -> dict[int, list[int]]:
    """Return, for each file, the blocks whose start and end quote states differ.

    A line preserves the state, flips it, or resets it to a fixed value. A block does the same, as
    determined by its last reset and the flips after it. At most one row per block is collected.
    """
    is_reset = F.col("from_outside") == F.col("from_inside")
    last_reset = F.max(F.when(is_reset, F.col("number"))).over(
        Window.partitionBy("file", "block")
    )
    block_transitions = (
        lines.where(F.col("from_outside") | ~F.col("from_inside"))
        .withColumn("number", F.monotonically_increasing_id())
        .withColumn("last_set", last_reset)
        .where(F.col("number") >= F.coalesce("last_set", F.lit(0)))
        .groupBy("file", "block")
        .agg(F.max(is_reset), F.count_if("from_outside") % 2 == 1)
    )
    quote_flips = defaultdict(list)
    for file, block, has_reset, odd_parity in sorted(block_transitions.collect()):
        if odd_parity != (has_reset and len(quote_flips[file]) % 2 == 1):
            quote_flips[file].append(block)
    if any(len(blocks) % 2 for blocks in quote_flips.values()):
        raise InputError(f"{path} has a quoted field that is never closed")
    return dict(quote_flips)


def _assemble_records(
    batches: Iterator[pa.RecordBatch], quote_flips: dict[int, list[int]]
) -> Iterator[pa.RecordBatch]:
    """Assemble a task's lines into records. Records spanning batches or blocks yield fragments."""
    current_block = None
    in_quotes = False
    header_pending = False
    record_offset = 0
    for lines in _split_by_block(batches):
        file = lines["file"][0].as_py()
        block = lines["block"][0].as_py()
        if current_block != (file, block):
            current_block = (file, block)
            header_pending = block == 0
            in_quotes = bisect_left(quote_flips.get(file, []), block) % 2 == 1

        quote_states = _compute_quote_states(in_quotes, lines)
        bounds = np.concatenate(
            ([0], np.flatnonzero(~quote_states[1:-1]) + 1, [len(lines)])
        )
        records = pc.binary_join(pa.ListArray.from_arrays(bounds, lines["line"]), "")
        starts_record = ~quote_states[bounds[:-1]]
        ends_record = ~quote_states[bounds[1:]]
        has_content = ~starts_record | (
            pc.binary_length(pc.ascii_ltrim(records, " \t\r\n")).to_numpy() > 0
        )
        columns = {
            "record": records,
            "is_header": header_pending & (np.cumsum(has_content) == 1),
            "opens": starts_record,
            "closes": ends_record,
            "file": np.full(len(records), file),
            "block": np.full(len(records), block),
            "number": record_offset + np.arange(len(records)),
        }
        yield pa.record_batch(columns).filter(has_content)
        in_quotes = quote_states[-1]
        record_offset = record_offset + len(records)
        header_pending &= not has_content.any()


def _split_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        files = batch["file"].to_numpy()
        blocks = batch["block"].to_numpy()
        boundaries = (
            np.flatnonzero((files[1:] != files[:-1]) | (blocks[1:] != blocks[:-1])) + 1
        )
        for start, stop in zip([0, *boundaries], [*boundaries, len(batch)]):
            yield batch[start:stop]


def _compute_quote_states(in_quotes: bool, lines: pa.RecordBatch) -> np.ndarray:
    """Return whether a quoted field is open before the first line and after each line."""
    from_outside, from_inside = (
        np.concatenate(([in_quotes], lines[name].to_numpy(zero_copy_only=False)))
        for name in ("from_outside", "from_inside")
    )
    last_reset = np.maximum.accumulate(
        np.arange(len(lines) + 1) * (from_outside == from_inside)
    )
    open_counts = np.cumsum(from_outside)
    return (open_counts - open_counts[last_reset] + from_outside[last_reset]) % 2 == 1
