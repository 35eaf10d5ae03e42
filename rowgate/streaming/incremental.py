"""Merge arriving feed files, and know the tables as they stood after each file.

Files count in the order of their merge, then of their earliest arrival, then
by name. Each row is kept with its own file's place in that order and the
places from which it is a repeat. One distributed pass over any number of new
files gives the valid and quarantine tables after every one of them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate import betting
from rowgate.operators.contract import coerce_bets
from rowgate.operators.csv_text import file_verdicts, ingest_lines
from rowgate.operators.repeats import PLACE
from rowgate.operators.sequence import running_totals, written_copy
from rowgate.streaming.store import BetStore


def _checksum(*columns: str) -> Column:
    return F.sum(F.pmod(F.xxhash64(*columns), F.lit(2**31))).alias("checksum")


def feed_files(feed: DataFrame) -> DataFrame:
    """feed_file, received_at (the earliest) and a checksum of each file of a raw feed."""
    return feed.groupBy("feed_file").agg(F.min("received_at").alias("received_at"), _checksum(*betting.BET_COLUMNS))


def arrived_files(lines: DataFrame, arrivals: DataFrame) -> DataFrame:
    """The same of each CSV file that has both lines and an arrival."""
    arrived = arrivals.groupBy("file_name").agg(F.min("arrived_at").alias("received_at"))
    sums = lines.groupBy("file_name").agg(_checksum("line_no", "line"))
    return arrived.join(sums, "file_name").withColumnRenamed("file_name", "feed_file")


class FeedHistory(BetStore):
    """A store of the bets of all merged feed files. A merge takes the files that no earlier merge took."""

    def merged_files(self) -> DataFrame:
        """feed_file, received_at and place of every merged file, with what else the merge was told of it."""
        merges = self.merges()
        if not merges:
            return self.spark.createDataFrame([], f"feed_file string, {PLACE} string")
        return self.spark.read.parquet(*[self._path("files", merge) for merge in merges])

    def agrees_with(self, files: DataFrame) -> bool:
        """Whether every merged file is among `files`, unchanged. What is merged cannot be taken back."""
        merged = self.merged_files()
        if "checksum" not in merged.columns:
            return True
        same = ["feed_file", "received_at", "checksum"]
        return merged.select(*same).exceptAll(files.select(*same)).isEmpty()

    def merge(self, feed: DataFrame, generated_at: datetime | None = None) -> bool:
        """Merge the files of a raw feed that are not merged yet; False if there are none."""
        return self.merge_bets(coerce_bets(feed, keep=["feed_file"]), feed_files(feed), generated_at)

    def merge_bets(self, bets: DataFrame, files: DataFrame, generated_at: datetime | None = None) -> bool:
        """Merge typed bets by their feed_file. `files` lists each file once, with received_at."""
        number = len(self.merges())
        merge = self._new_name(number)
        new = files.join(self.merged_files().select("feed_file"), "feed_file", "left_anti")
        place = F.concat_ws(" ", F.lit(f"{number:08d}"), F.col("received_at").cast("string"), "feed_file")
        new.withColumn(PLACE, place).write.parquet(self._path("files", merge))
        new = self.spark.read.parquet(self._path("files", merge))
        if new.isEmpty():
            return False
        self._merge(bets.join(new.select("feed_file", PLACE), "feed_file"), merge, merge, generated_at)
        return True

    def annotated(self, after: str | None = None) -> DataFrame:
        """Annotated bets of all merged files, or as they stood after the file `after`."""
        if after is None:
            return super().annotated()
        found = self.merged_files().filter(F.col("feed_file") == F.lit(after)).first()
        if found is None:
            raise ValueError(f"{after} is not merged")
        return super().annotated(found[PLACE])

    def log(self) -> DataFrame:
        """One row per merged file, in order: merge_no, the file, its rows, and
        the valid and invalid bets of all files up to it."""
        logs = self.spark.read.parquet(*[self._path("log", merge) for merge in self.merges()])
        files = self.merged_files().join(logs.select(PLACE, "rows", "_valid"), PLACE, "left").fillna(0, ["rows", "_valid"])
        totals = {"merge_no": F.lit(1), "_rows": F.col("rows"), "total_valid_bets": F.col("_valid")}
        counted = running_totals(files, [F.col(PLACE)], totals)
        return counted.withColumn("total_invalid_bets", F.col("_rows") - F.col("total_valid_bets")).drop("_rows", "_valid", "checksum")


def take_in_csv_files(history: FeedHistory, lines: DataFrame, arrivals: DataFrame) -> bool:
    """Merge the CSV files that have arrived since the last call; False if there are none.

    `arrivals` holds file_name and arrived_at, of which the earliest counts.
    Rejected files are merged without bets, with the `reason` in the list of files.
    """
    files = arrived_files(lines, arrivals).join(history.merged_files().select("feed_file"), "feed_file", "left_anti")
    files = written_copy(files, "new-files")
    lines = lines.join(files.select(F.col("feed_file").alias("file_name")), "file_name", "left_semi")
    reasons = file_verdicts(lines).select(F.col("file_name").alias("feed_file"), "reason")
    bets = ingest_lines(lines).withColumnRenamed("file_name", "feed_file")
    return history.merge_bets(bets, files.join(reasons, "feed_file"))
