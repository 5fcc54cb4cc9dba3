"""Queries that build the dashboard panels."""

from pyspark.sql import DataFrame, SparkSession

from threadmood.operators.history import filter_time_range, with_emotion
from threadmood.plans.analysis import clean_history
from threadmood.plans.dashboard import (
    run_workflow,
    write_community_dashboards,
    write_dashboard,
)
from threadmood.queries import shared_sql as sql
from threadmood.queries.dataset import Dataset
from threadmood.queries.history import SCORE_HISTORY_MERGE_SQL
from threadmood.reports import panels
from threadmood.reports.clock import weekday_heatmap
from threadmood.schemas import METRICS, SCORES

START, END = "2024-02-01", "2024-03-15"
WORKFLOW = {"community": "technology", "start": "2024-01-01", "end": "2024-01-31"}
READER_ZONES = ("America/New_York", "Asia/Kolkata")

_IN_RANGE = f"timestamp BETWEEN '{START}' AND '{END}'"


def _bind_panel_sql(panel_sql: str, scores: str = sql.DATED_SCORES) -> str:
    """Prepend the ``shown`` CTE that a panel query reads from, defined over ``scores``."""
    return f"WITH shown AS MATERIALIZED (FROM {scores}) {panel_sql}"


def scores_time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return min and max score timestamps, overall and per community, to bound report ranges."""
    return panels.time_bounds(Dataset(spark, data_dir).scores())


SCORES_TIME_BOUNDS_SQL = """
SELECT if(grouping(community) = 1, 'all', 'community') AS scope, community,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
       count(timestamp) AS dated_rows
FROM score_history GROUP BY ROLLUP (community)"""


def scores_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter scores to a time range with inclusive bounds."""
    return filter_time_range(Dataset(spark, data_dir).scores(), START, END).select(
        "seq", *SCORES.names
    )


SCORES_DATE_RANGE_SQL = f"""
SELECT seq, timestamp, {sql.METRIC_COLUMNS} FROM {sql.SCORES} WHERE {_IN_RANGE}"""


def emotion_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each score with its emotion class."""
    return with_emotion(Dataset(spark, data_dir).scores()).select(
        "seq", "flair", "emotion"
    )


EMOTION_LABEL_SQL = f"SELECT seq, flair, emotion FROM {sql.SCORES}"


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily means of all seven metrics, with nulls for days that have no scores."""
    return panels.daily_trend(Dataset(spark, data_dir).dated_scores())


_TREND_WITH_POSTS = f"""
SELECT day, count(timestamp) AS posts, {sql.each("avg({0}) AS {0}")}
FROM (SELECT unnest(generate_series(min(timestamp)::DATE, max(timestamp)::DATE, INTERVAL 1 DAY))
             ::DATE AS day FROM shown)
LEFT JOIN shown ON timestamp::DATE = day GROUP BY day"""
_TREND = f"SELECT * EXCLUDE (posts) FROM ({_TREND_WITH_POSTS})"
DAILY_TREND_SQL = _bind_panel_sql(_TREND)


def emotion_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each emotion, sorted by descending count."""
    return panels.emotion_distribution(Dataset(spark, data_dir).dated_scores())


_DISTRIBUTION = """
SELECT emotion, count(*) AS count, count(*) / sum(count(*)) OVER () AS share
FROM shown GROUP BY emotion ORDER BY count DESC, emotion"""
EMOTION_DISTRIBUTION_SQL = _bind_panel_sql(_DISTRIBUTION)


def hourly_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the mean classifier score to one row per date and one column per hour."""
    return panels.hourly_heatmap(Dataset(spark, data_dir).dated_scores())


_HEATMAP = f"""
SELECT timestamp::DATE AS day,
       {sql.each("avg(flair) FILTER (hour(timestamp) = {0}) AS h{0:02d}", range(24))}
FROM shown WHERE flair IS NOT NULL GROUP BY day"""
HOURLY_HEATMAP_SQL = _bind_panel_sql(_HEATMAP)


def local_weekday_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute post counts and mean sentiment by local weekday and hour in two time zones."""
    return weekday_heatmap(
        filter_time_range(Dataset(spark, data_dir).first_scores("id")), READER_ZONES
    )


LOCAL_WEEKDAY_HEATMAP_SQL = f"""
WITH local AS (
    SELECT zone, flair, timezone(zone, timezone('UTC', timestamp)) AS clock
    FROM (SELECT *, unnest({list(READER_ZONES)}) AS zone FROM {sql.SCORES_BY_POST}))
SELECT week.zone, weekday, hour, count(clock) AS posts, avg(flair) AS flair_mean
FROM (SELECT unnest({list(READER_ZONES)}) AS zone, (range // 24 + 1)::INTEGER AS weekday,
             (range % 24)::INTEGER AS hour FROM range(168)) AS week
LEFT JOIN local ON local.zone = week.zone AND isodow(clock) = weekday AND hour(clock) = hour
GROUP BY ALL"""


def emotion_profile_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three models' mean scores in wide format, with one row per emotion."""
    return panels.emotion_means(Dataset(spark, data_dir).dated_scores())


_MEANS = """
SELECT emotion, avg(flair) AS flair, avg(tb_polarity) AS tb_polarity,
       avg(vader_compound) AS vader_compound
FROM shown GROUP BY emotion"""
EMOTION_PROFILE_WIDE_SQL = _bind_panel_sql(_MEANS)


def emotion_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean scores in long format, with one row per emotion and model."""
    return panels.emotion_profile(Dataset(spark, data_dir).dated_scores())


_PROFILE = f"""
SELECT emotion, unnest(['Flair', 'TextBlob', 'VADER']) AS model,
       unnest([flair, tb_polarity, vader_compound]) AS mean
FROM ({_MEANS})"""
EMOTION_PROFILE_SQL = _bind_panel_sql(_PROFILE)


def emotion_profile_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``emotion_profile`` after deduplicating the history by timestamp."""
    return panels.emotion_profile(Dataset(spark, data_dir).first_scores("timestamp"))


EMOTION_PROFILE_LONG_SQL = _bind_panel_sql(_PROFILE, sql.SCORES_BY_TIME)


def model_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled points in a date range for the model comparison scatter plot."""
    return panels.model_points(
        filter_time_range(Dataset(spark, data_dir).dated_scores(), START, END)
    )


MODEL_POINTS_SQL = f"""
SELECT seq, timestamp, flair, tb_polarity, vader_compound, emotion
FROM {sql.SCORES} WHERE {_IN_RANGE}"""


def model_points_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniformly sample up to 500 points per emotion from the cleaned history, with weights."""
    return panels.sample_points(Dataset(spark, data_dir).first_scores("timestamp"))


def model_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations between the three models' primary scores."""
    return panels.model_correlation(Dataset(spark, data_dir).dated_scores())


_CORRELATION = " UNION ALL ".join(
    f"""SELECT '{a}' AS model_a, '{b}' AS model_b, count(*) AS n,
               if(count(DISTINCT {a}) > 1 AND count(DISTINCT {b}) > 1, corr({a}, {b}), NULL) AS r
        FROM shown WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a, b in panels.MODEL_PAIRS
)
MODEL_CORRELATION_SQL = _bind_panel_sql(_CORRELATION)


def model_scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin model score pairs into 2D histograms, for data too large for a scatter plot."""
    return panels.scatter_density(Dataset(spark, data_dir).dated_scores())


MODEL_SCATTER_DENSITY_SQL = _bind_panel_sql(
    " UNION ALL ".join(
        f"""SELECT '{a}' AS model_a, '{b}' AS model_b,
                   least(floor(16 * {a}), 15)::INTEGER AS cell_a,
                   least(floor(16 * {b}), 15)::INTEGER AS cell_b, emotion, count(*) AS n
            FROM shown WHERE abs({a}) <= 1 AND abs({b}) <= 1 GROUP BY ALL"""
        for a, b in panels.MODEL_PAIRS
    )
)


def extreme_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most positive and the three most negative scores."""
    return panels.extreme_posts(Dataset(spark, data_dir).dated_scores())


_EXTREMES = f"""
SELECT side, place, seq, timestamp, flair, emotion
FROM {sql.build_extremes_sql("shown", by="", ties="timestamp, seq")}"""
EXTREME_POSTS_SQL = _bind_panel_sql(_EXTREMES)


def top_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest classifier scores in descending order."""
    top_df = panels.top_k_by_sentiment(
        Dataset(spark, data_dir).dated_scores(), "positive"
    )
    return top_df.select("timestamp", "flair", "emotion")


TOP_POSITIVE_SQL = f"""
SELECT timestamp, flair, emotion FROM ({EXTREME_POSTS_SQL}) WHERE side = 'positive'"""


def top_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three lowest classifier scores in ascending order."""
    top_df = panels.top_k_by_sentiment(
        Dataset(spark, data_dir).dated_scores(), "negative"
    )
    return top_df.select("timestamp", "flair", "emotion")


TOP_NEGATIVE_SQL = f"""
SELECT timestamp, flair, emotion FROM ({EXTREME_POSTS_SQL}) WHERE side = 'negative'"""


def dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all panels for a date range of the cleaned history and return them unpivoted."""
    dataset = Dataset(spark, data_dir)
    history_path = dataset.path("score_history")
    output_path = dataset.output("dashboard")
    return panels.unpivot_panels(
        write_dashboard(spark, history_path, output_path, START, END)
    )


def _unpivot_panel_sql(
    panel_name: str, panel_sql: str, item_expr: str, measures: tuple[str, ...]
) -> str:
    """Build SQL that unpivots a panel query to one row per item and measure."""
    return f"""SELECT '{panel_name}' AS panel, {item_expr} AS item, unnest({list(measures)}) AS measure,
                      unnest([{sql.each("{0}::DOUBLE", measures)}]) AS value FROM ({panel_sql})"""


_PANEL_CELLS = (
    _unpivot_panel_sql("daily_trend", _TREND, "day::VARCHAR", METRICS),
    _unpivot_panel_sql(
        "emotion_distribution", _DISTRIBUTION, "emotion", ("count", "share")
    ),
    _unpivot_panel_sql("hourly_heatmap", _HEATMAP, "day::VARCHAR", panels.HOUR_COLUMNS),
    f"SELECT 'emotion_profile', * FROM ({_PROFILE})",
    _unpivot_panel_sql(
        "model_correlation", _CORRELATION, "model_a || '/' || model_b", ("n", "r")
    ),
    _unpivot_panel_sql(
        "extreme_posts",
        _EXTREMES,
        "concat_ws('/', side, place, strftime(timestamp, '%Y-%m-%d %H:%M:%S'))",
        ("flair",),
    ),
)
DASHBOARD_TABLES_SQL = _bind_panel_sql(
    " UNION ALL ".join(_PANEL_CELLS), f"(FROM {sql.SCORES_BY_TIME} WHERE {_IN_RANGE})"
)


def community_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history by post, write each community's panels and return them unpivoted."""
    dataset = Dataset(spark, data_dir)
    history_path = dataset.output("history")
    clean_history(spark, dataset.path("score_history"), history_path, repeats="post")
    tables = write_community_dashboards(
        spark, history_path, dataset.output("dashboards")
    )
    return panels.unpivot_panels(tables, by=["community"])


COMMUNITY_DASHBOARDS_SQL = f"""
WITH merged AS MATERIALIZED (
    FROM {sql.DATED_SCORES} SEMI JOIN ({SCORE_HISTORY_MERGE_SQL}) USING (seq))
SELECT own AS community, cells.*
FROM (SELECT DISTINCT community AS own FROM merged WHERE community IS NOT NULL), LATERAL (
    WITH shown AS NOT MATERIALIZED (FROM merged WHERE community = own)
    {" UNION ALL ".join(_PANEL_CELLS)}) AS cells"""


def archive_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end workflow for one community and month, and return the daily trend."""
    dataset = Dataset(spark, data_dir)
    archive_path = dataset.path("submissions")
    output_path = dataset.output("workflow")
    history_df = run_workflow(
        spark, archive_path, output_path, dataset.scorer(), **WORKFLOW
    )
    return panels.daily_trend(history_df, count_posts=True)


_WORKFLOW_TEXTS = f"""(
    FROM {sql.TEXTS}
    WHERE community = '{WORKFLOW["community"]}'
      AND timestamp BETWEEN '{WORKFLOW["start"]}' AND '{WORKFLOW["end"]}'
    QUALIFY row_number() OVER (PARTITION BY timestamp ORDER BY id) = 1)"""
ARCHIVE_TO_DASHBOARD_SQL = _bind_panel_sql(
    _TREND_WITH_POSTS, sql.scored(_WORKFLOW_TEXTS)
)
