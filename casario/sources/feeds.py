"""Process a change feed incrementally, in batches by arrival time.

No period is ever final: a file may land long after its rows were received. A job therefore
checkpoints a fingerprint of each period it processes, and reprocesses the period when that
fingerprint changes.
"""

import posixpath
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casario.functions.dates import to_month_index, to_utc_date
from casario.sources.storage import glob, join_path, write_text_file


@dataclass(frozen=True)
class ArrivalPeriod:
    """An arrival window of whole UTC months. Fixed boundaries keep batches stable across runs."""

    first_day: date
    months: int = 1

    @property
    def number(self) -> int:
        """The period's first month as a YYYYMM integer, such as 202605."""
        return self.first_day.year * 100 + self.first_day.month

    def rows(self, feed: DataFrame) -> DataFrame:
        """Return the rows received in the period, using a range filter pushed down to the scan."""
        start_month = self.first_day.year * 12 + self.first_day.month
        received_at = F.col("recebido_em")
        return feed.where(
            (received_at >= _month_start(start_month))
            & (received_at < _month_start(start_month + self.months))
        )


def compute_period_fingerprints(
    feed: DataFrame, id_column: str, months: int = 1
) -> dict[ArrivalPeriod, int]:
    """Map each non-empty period, in chronological order, to the sum of its row ID hashes."""
    month_index = to_month_index(to_utc_date(F.col("recebido_em")))
    hash_sum = F.sum(F.xxhash64(id_column).cast("decimal(28,0)"))
    periods = sorted(
        feed.groupBy(month_index - (month_index - 1) % months).agg(hash_sum).collect()
    )
    return {
        ArrivalPeriod(_month_start(start).date(), months): int(fingerprint)
        for start, fingerprint in periods
    }


class FeedCheckpoint:
    """Track processed periods. Each commit is an empty marker file, so it is never partial."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = join_path(folder, "recibos")
        file_names = map(
            posixpath.basename, glob(spark, join_path(self._folder, "[0-9]*"))
        )
        self._issued = sorted(tuple(map(int, name.split("_"))) for name in file_names)

    def __len__(self) -> int:
        return len(self._issued)

    def latest(self) -> dict[int, int]:
        """Return the last committed fingerprint of each processed period, by period number."""
        return {period: fingerprint for _, period, fingerprint in self._issued}

    def issue(self, period: ArrivalPeriod, fingerprint: int) -> None:
        """Commit the period, recording that all output derived from it has been written."""
        commit = (len(self), period.number, fingerprint)
        write_text_file(
            self._spark, join_path(self._folder, "_".join(map(str, commit))), ""
        )
        self._issued.append(commit)


def _month_start(month_index: int) -> datetime:
    """Return the UTC start of the month with this index, as defined by `to_month_index`."""
    year, month = divmod(month_index - 1, 12)
    return datetime(year, month + 1, 1, tzinfo=timezone.utc)
