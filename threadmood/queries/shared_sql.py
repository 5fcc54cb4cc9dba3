"""Shared DuckDB fragments used to build the SQL equivalent of each query."""

from collections.abc import Iterable

from threadmood.schemas import HEADLINE_METRICS, METRICS


def each(template: str, names: Iterable[object] = METRICS) -> str:
    """Substitute each name for ``{0}`` in the template and join the results with commas."""
    return ", ".join(template.format(name) for name in names)


def emotion_sql(score_expr: str) -> str:
    """Return SQL that maps a signed confidence to its emotion class."""
    return f"""CASE WHEN {score_expr} >= 0.9 THEN 'Very Positive' WHEN {score_expr} >= 0.5 THEN 'Positive'
        WHEN {score_expr} <= -0.9 THEN 'Very Negative' WHEN {score_expr} <= -0.5 THEN 'Negative'
        ELSE 'Neutral' END"""


def tokens_sql(text_expr: str) -> str:
    """Return SQL that tokenizes text into a list of words, preserving case."""
    return rf"regexp_extract_all(coalesce({text_expr}, ''), '[\p{{L}}'']+')"


# DuckDB lowercases per character, so apply the Unicode dotted I and final sigma rules explicitly.
_LOWER_TOKEN = (
    r"lower(regexp_replace(replace(token, 'İ', 'i' || chr(775)), '(\pL)Σ$', '\1ς'))"
)


def words_sql(text_expr: str) -> str:
    """Return SQL that tokenizes text into a list of lowercase words."""
    return f"list_transform({tokens_sql(text_expr)}, lambda token: {_LOWER_TOKEN})"


EMOTIONS = "['Very Positive', 'Positive', 'Neutral', 'Negative', 'Very Negative']"
HEADLINE_MEANS = each("avg({0}) AS {0}_mean", HEADLINE_METRICS)
METRIC_COLUMNS = each("{0}")
POST_WORDS = words_sql("concat_ws(' ', title, selftext)")

FETCHES = """(
    SELECT *, make_timestamp(CAST(created_utc AS BIGINT) * 1000000) AS timestamp
    FROM submissions WHERE id IS NOT NULL AND isfinite(created_utc))"""

POSTS = f"(FROM {FETCHES} QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetch_id DESC) = 1)"

POSTS_LAYOUT = """id, title, coalesce(replace(selftext, chr(10), ' '), '') AS selftext, url,
    coalesce(author, 'None') AS author, score, created_utc, num_comments, permalink,
    link_flair_text AS flair, timestamp AS publish_date"""

TEXT = r"""regexp_replace(replace(concat_ws(' ', title, selftext), chr(10), ' '),
    '^[\t-\r\x1c-\x1f\x{85}\p{Z}]+|[\t-\r\x1c-\x1f\x{85}\p{Z}]+$', '', 'g')"""

HAS_VISIBLE_TEXT = r"regexp_matches(concat(title, selftext), '[^\t-\r\x{85}\p{Z}]')"


def texts_sql(posts: str, condition: str = "title <> '' AND selftext <> ''") -> str:
    """Return SQL that selects non-blank posts matching ``condition`` and adds a ``text`` column."""
    return f"(SELECT *, {TEXT} AS text FROM {posts} WHERE {condition} AND {HAS_VISIBLE_TEXT})"


TEXTS = texts_sql(POSTS)
NON_EMPTY_TEXTS = f"(FROM {TEXTS} WHERE text <> '')"

SCORES = f"""(
    SELECT *, {emotion_sql("flair")} AS emotion
    FROM (SELECT * REPLACE ({each("if(isfinite({0}), {0}, NULL) AS {0}")}) FROM score_history))"""

DATED_SCORES = f"(FROM {SCORES} WHERE timestamp IS NOT NULL)"


def first_scores(*keys: str) -> str:
    """Return SQL that selects the score with the lowest ``seq`` for each non-null key."""
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    return f"""(FROM {SCORES} WHERE {keys_not_null}
        QUALIFY row_number() OVER (PARTITION BY {", ".join(keys)} ORDER BY seq) = 1)"""


SCORES_BY_TIME = first_scores("timestamp")
SCORES_BY_POST = first_scores("id")
COMMUNITY_SCORES = first_scores("community", "timestamp")

SCORED_POSTS = f"""(
    FROM {POSTS} LEFT JOIN (SELECT id, seq, emotion, {METRIC_COLUMNS} FROM {SCORES_BY_POST})
    USING (id))"""


def bucket_start_sql(timestamp_expr: str, minutes: int = 60) -> str:
    """Return SQL that rounds a timestamp down to the start of its bucket."""
    return f"time_bucket(INTERVAL {minutes} MINUTE, {timestamp_expr}, TIMESTAMP '1970-01-01')"


def time_spine_sql(scores: str, minutes: int = 60, by: str = "") -> str:
    """Return SQL for a time spine from the earliest timestamp's floor to the latest's ceiling."""
    end_expr = f"max(timestamp) + INTERVAL {minutes} MINUTE - INTERVAL 1 MICROSECOND"
    return f"""(
        SELECT * EXCLUDE (first, last)
        FROM (SELECT *, unnest(generate_series(first, last, INTERVAL {minutes} MINUTE)) AS bucket
              FROM (SELECT {by and by + ","} {bucket_start_sql("min(timestamp)", minutes)} AS first,
                           {bucket_start_sql(end_expr, minutes)} AS last
                    FROM {scores} GROUP BY ALL)))"""


def bucket_stats_sql(scores: str, minutes: int = 60, by: str = "") -> str:
    """Return SQL for the mean and count of each metric per non-empty bucket."""
    return f"""(
        SELECT {by and by + ","} {bucket_start_sql("timestamp", minutes)} AS bucket,
               {each("avg({0}) AS {0}_mean, count({0}) AS {0}_count")}
        FROM {scores} WHERE timestamp IS NOT NULL GROUP BY ALL)"""


def series_sql(scores: str, minutes: int = 60, by: str = "") -> str:
    """Return SQL for the time series of means and counts, with missing buckets zero-filled."""
    zero_filled = each(
        "coalesce({0}_mean, 0) AS {0}_mean, coalesce({0}_count, 0) AS {0}_count"
    )
    return f"""(
        WITH bucketed AS MATERIALIZED (FROM {scores})
        SELECT * REPLACE ({zero_filled})
        FROM {time_spine_sql("bucketed", minutes, by)}
        NATURAL LEFT JOIN {bucket_stats_sql("bucketed", minutes, by)})"""


def build_extremes_sql(scores: str, by: str, ties: str) -> str:
    """Return SQL for each group's top and bottom three rows by ``flair``, with side and rank."""
    return f"""(
        SELECT *, CAST(row_number() OVER (PARTITION BY {by and by + ","} side
                   ORDER BY direction * flair NULLS LAST, {ties}) AS INTEGER) AS place
        FROM (SELECT *, unnest(['positive', 'negative']) AS side, unnest([-1, 1]) AS direction
              FROM {scores})
        QUALIFY place <= 3)"""


def scored(texts: str) -> str:
    """Return SQL adding all seven metrics to ``texts`` with window functions and exact decimals."""
    return rf"""(
    WITH numbered AS MATERIALIZED (
        SELECT *, row_number() OVER () AS text_no, regexp_matches(text, '\p{{Ll}}') AS mixed_case,
               0.292 * least(length(text) - length(replace(text, '!', '')), 4) AS emphasis
        FROM {texts}),
    tokens AS (
        SELECT text_no, mixed_case, unnest(found) AS token, generate_subscripts(found, 1) AS spot
        FROM (SELECT text_no, mixed_case, {tokens_sql("text")} AS found FROM numbered)),
    context AS (
        SELECT tokens.*, weight, polarity, subjectivity,
               nullif(CAST(valence AS DECIMAL(18, 10)), 0) AS valence,
               coalesce(lag(kind, 1) OVER reading, '') AS back1,
               coalesce(lag(kind, 2) OVER reading, '') AS back2,
               coalesce(lag(kind, 3) OVER reading, '') AS back3,
               min(if(kind = 'contrast', spot, NULL)) OVER (PARTITION BY text_no) AS turn
        FROM (SELECT *, {_LOWER_TOKEN} AS word FROM tokens) AS tokens
        LEFT JOIN word_weights USING (word)
        LEFT JOIN lexicon USING (word)
        LEFT JOIN modifiers USING (word)
        WINDOW reading AS (PARTITION BY text_no ORDER BY spot)),
    adjusted AS (
        SELECT text_no, weight, polarity IS NOT NULL AND subjectivity IS NOT NULL AS hit,
               polarity * if(back1 = 'booster', 1.3, 1)
                   * if('negator' IN (back1, back2), -0.5, 1) AS p,
               subjectivity * if(back1 = 'booster', 1.3, 1) AS s,
               CAST(valence + sign(valence) * (
                   if(mixed_case AND NOT regexp_matches(token, '\p{{Ll}}'), 0.733, 0)
                   + if(back1 = 'booster', 0.293, 0) + if(back2 = 'booster', 0.27835, 0)
                   + if(back3 = 'booster', 0.2637, 0)) AS DECIMAL(24, 10))
                   * CAST(if('negator' IN (back1, back2, back3), -0.74, 1) AS DECIMAL(3, 2))
                   * CAST(coalesce(1 + 0.5 * sign(spot - turn), 1) AS DECIMAL(2, 1)) AS v
        FROM context),
    totals AS (
        SELECT text_no, sum(weight) AS weights, sum(v) AS valences,
               avg(greatest(-1, least(1, p))) FILTER (hit) AS polarity,
               avg(greatest(0, least(1, s))) FILTER (hit) AS subjectivity,
               sum(if(v > 0, v + 1, 0)) AS up, sum(if(v < 0, 1 - v, 0)) AS down,
               count(*) - count(v) AS flat
        FROM adjusted GROUP BY text_no),
    masses AS (
        SELECT *, 0.25 + coalesce(weights, 0) AS z,
               CAST(valences + sign(valences) * emphasis AS DOUBLE) AS total,
               (up + if(up > down, emphasis, 0)) * 100000000 AS pos,
               (down + if(down > up, emphasis, 0)) * 100000000 AS neg, flat * 100000000 AS neu
        FROM (SELECT text_no, emphasis FROM numbered) LEFT JOIN totals USING (text_no))
    SELECT numbered.*, if(z < 0, -1, 1) / (1 + exp(-abs(z))) AS flair,
           coalesce(polarity, 0) AS tb_polarity, coalesce(subjectivity, 0) AS tb_subjectivity,
           coalesce(round(1000 * pos / (pos + neg + neu)) / 1000, 0) AS vader_pos,
           coalesce(round(1000 * neg / (pos + neg + neu)) / 1000, 0) AS vader_neg,
           coalesce(round(1000 * neu / (pos + neg + neu)) / 1000, 1) AS vader_neu,
           coalesce(round(total / sqrt(total * total + 15), 4), 0) AS vader_compound
    FROM numbered JOIN masses USING (text_no))"""
