"""Resumable, idempotent backfill of a score history from the archive."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.functions.times import TimestampLike, as_utc, instant
from threadmood.operators.history import clean
from threadmood.operators.posts import prepare_archive_texts, get_current_posts
from threadmood.plans.analysis import append_scores, write_buckets
from threadmood.scoring.scorer import Scorer
from threadmood.sources.inputs import read_archive, open_stored_history


@dataclass(frozen=True)
class BackfillRun:
    """A run covering the half-open fetch time range ``[since, before)``. ``None`` is unbounded."""

    number: int
    since: TimestampLike | None
    before: TimestampLike | None

    def fetches(self, archive: DataFrame) -> DataFrame:
        """Filter the archive to this run's fetch time range."""
        if self.since is not None:
            archive = archive.filter(F.col("fetched_at") >= instant(self.since))
        if self.before is not None:
            archive = archive.filter(F.col("fetched_at") < instant(self.before))
        return archive


def split_into_runs(*boundaries: TimestampLike) -> list[BackfillRun]:
    """Split the full timeline at the given boundaries into runs numbered from 1."""
    intervals = pairwise([None, *sorted(map(as_utc, boundaries)), None])
    return [
        BackfillRun(run_number, *interval)
        for run_number, interval in enumerate(intervals, start=1)
    ]


class Backfill:
    """Scores the archive one run at a time into a stored history and a buckets CSV.

    Progress is tracked through the history's commit labels, so a new instance resumes an
    interrupted backfill and skips completed steps.
    """

    def __init__(
        self,
        spark: SparkSession,
        archive_path: str,
        history_path: str,
        buckets_path: str,
        scorer: Scorer,
        repeats: str = "time",
    ):
        self.history = open_stored_history(spark, history_path)
        self._archive = read_archive(spark, archive_path)
        self._buckets_path = buckets_path
        self._scorer = scorer
        self._repeats = repeats

    def append(self, run: BackfillRun) -> None:
        """Score the run's posts and append them in ascending id order."""
        label = f"run_{run.number}_scored"
        if not self.history.has(label):
            scores = self._scorer.score(
                prepare_archive_texts(get_current_posts(run.fetches(self._archive)))
            )
            append_scores(self.history, scores, ["id"], run_id=run.number, label=label)

    def complete(self, run: BackfillRun) -> None:
        """Execute the run's remaining steps: append, clean, and rebuild the buckets."""
        self.append(run)
        cleaned = clean(self.history.read(), self._repeats)
        self.history.replace(cleaned, label=f"run_{run.number}_cleaned")
        write_buckets(self.history.read(), self._buckets_path)


def backfill_history(
    spark: SparkSession,
    archive_path: str,
    history_path: str,
    buckets_path: str,
    boundaries: Sequence[TimestampLike],
    scorer: Scorer,
    repeats: str = "time",
) -> DataFrame:
    """Score the whole archive in runs split at the given fetch times, and return the history.

    To resume, call again with the same boundaries; completed runs are not rescored.

    Args:
        repeats: deduplication mode: ``time``, ``community-time`` or ``post``.
    """
    backfill = Backfill(
        spark, archive_path, history_path, buckets_path, scorer, repeats
    )
    for run in split_into_runs(*boundaries):
        backfill.complete(run)
    return backfill.history.read()
