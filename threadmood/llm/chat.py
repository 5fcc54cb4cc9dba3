"""Deduplicate logged conversation snapshots and render them as training text.

A chat service logs the full conversation again with every reply, so most logged conversations are
just a prefix of a longer one. This module uses only DataFrame operations.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmood.llm.columns import null_to_empty
from threadmood.llm.joins import hint_shuffle_hash
from threadmood.operators.lookup import Lookup
from threadmood.operators.ranking import with_rank, with_running_total
from threadmood.runtime import materialize

UNKNOWN_ROLE = "unknown"
TURNS_PER_TASK = 1024

_TURN_KEY = ["conv_id", "order"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening`` + role + ``separator`` + text + ``closing``."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"

    @property
    def markers(self) -> list[str]:
        """The opening and closing delimiters, which must be escaped inside a turn."""
        return list(
            dict.fromkeys(filter(None, [self.opening.strip(), self.closing.strip()]))
        )


def format_chats(
    chat_log: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_task: int = TURNS_PER_TASK,
) -> DataFrame:
    """Render the maximal conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    A conversation is dropped if its roles and texts are a prefix of a longer one. Among duplicates,
    the smallest id is kept. Turn numbers are used only for ordering. Each remaining conversation
    becomes one row containing all its turns, without truncation.

    To prevent turn injection, template markers in a text or role, and the separator in a role, are
    escaped with a backslash before their last character. Already escaped ones get another backslash.

    Rows with a null ``conv_id`` are dropped. Null roles become ``UNKNOWN_ROLE``, null texts become
    empty, and null turn numbers sort last. Identical rows are deduplicated; distinct rows with the
    same turn number are all kept, ordered by SHA-256 digest. Other columns are ignored, and empty
    input produces empty output.

    Args:
        turns_per_task: longer conversations are hashed in parallel slices, with the same result.

    Returns:
        ``conv_id``, ``n_turns``, ``n_copies`` (the count of identical conversations, including this
        one), ``text``, and ``spans``: each turn's ``role`` and the zero-based ``start`` and
        ``length`` of its content in code points, for loss masking.
    """
    turns = _normalize_turns(chat_log)
    prefixes = materialize(
        _prefix_hashes(*_number_turns(turns.select(*_TURN_KEY), turns_per_task))
    )
    maximal_convs = (
        turns.groupBy("conv_id")
        .agg(F.collect_set(F.struct("order", "role", "text")).alias("turns"))
        .join(hint_shuffle_hash(_find_maximal_conversations(prefixes)), "conv_id")
    )
    return _render_conversations(
        maximal_convs.select("conv_id", "n_copies", F.inline("turns")), template
    )


def _normalize_turns(chat_log: DataFrame) -> DataFrame:
    role = F.coalesce("role", F.lit(UNKNOWN_ROLE))
    text = null_to_empty("text")
    digest = F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256)).substr(
        1, 16
    )
    sort_key = F.struct(
        F.col("turn").isNull().alias("unnumbered"), "turn", digest.alias("digest")
    )
    return chat_log.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", sort_key.alias("order"), role.alias("role"), text.alias("text")
    )


def _number_turns(turns: DataFrame, max_turns: int) -> tuple[DataFrame, DataFrame]:
    """Deduplicate turns and add row number ``place``, returning (short, long) conversations' turns.

    A conversation of up to ``max_turns`` rows is numbered in one task after a single shuffle. Only
    longer conversations need range partitioning.
    """
    row_counts = turns.groupBy("conv_id").agg(F.count("*").alias("rows"))
    long_convs = Lookup.measure(
        materialize(row_counts.filter(F.col("rows") > max_turns)), "conv_id"
    )
    turn_window = Window.partitionBy("conv_id").orderBy("order")
    short_df = (
        long_convs.join(turns, ["order"], "left")
        .filter(F.col("rows").isNull())
        .select(*_TURN_KEY)
        .repartition("conv_id")
        .distinct()
        .withColumn("place", F.row_number().over(turn_window).cast("long"))
    )
    if not long_convs.size:
        return short_df, short_df.limit(0)
    long_df = long_convs.join(turns, ["order"], "semi").distinct()
    return short_df, materialize(with_rank(long_df, ["conv_id"], ["order"]))


def _prefix_hashes(short_df: DataFrame, long_df: DataFrame) -> DataFrame:
    """Return each turn's ``place``, cumulative ``prefix`` hash and ``is_last`` flag.

    The hash is a running sum of positive 92-bit terms, each derived from a turn's position and
    content. Using a sum lets conversations of any length be hashed in parallel slices.
    """
    high_bits = F.shiftrightunsigned(F.xxhash64("place", "order.digest"), 4).cast(
        "decimal(19, 0)"
    )
    low_bits = F.shiftrightunsigned(F.xxhash64("order.digest", "place"), 32)
    term = (high_bits * 2**32 + low_bits + 1).cast("decimal(28, 0)").alias("term")
    short_df, long_df = (
        turns.select("conv_id", "place", term) for turns in (short_df, long_df)
    )
    conv_window = Window.partitionBy("conv_id")
    short_totals = short_df.select(
        "*",
        F.sum("term").over(conv_window.orderBy("place")).alias("running_total"),
        F.sum("term").over(conv_window).alias("group_total"),
    )
    return short_totals.unionByName(
        with_running_total(long_df, ["conv_id"], ["place"], "term")
    ).select(
        "conv_id",
        "place",
        F.col("running_total").alias("prefix"),
        (F.col("running_total") == F.col("group_total")).alias("is_last"),
    )


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return ``conv_id`` and ``n_copies`` for distinct conversations, excluding proper prefixes."""
    distinct_convs = (
        prefixes.filter("is_last")
        .groupBy("prefix")
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    )
    proper_prefixes = prefixes.filter(~F.col("is_last")).select("prefix").distinct()
    return distinct_convs.join(proper_prefixes, "prefix", "anti").drop("prefix")


def _escape_markers(text: Column, markers: list[str]) -> Column:
    for marker in filter(None, markers):
        *prefix, last = (rf"\x{{{ord(character):x}}}" for character in marker)
        escaped = F.regexp_replace(text, rf"{''.join(prefix)}\\*+(?={last})", r"$0\\")
        text = F.when(text.contains(marker[:-1]), escaped).otherwise(text)
    return text


def _render_conversations(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Render one row per conversation. Its turns already share a partition, avoiding a shuffle."""
    role = _escape_markers(F.col("role"), [*template.markers, template.separator])
    header = F.concat(F.lit(template.opening), role, F.lit(template.separator))
    turn_window = Window.partitionBy("conv_id").orderBy("order")
    end = F.sum(F.length("written")).over(turn_window) - len(template.closing)
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("end", "length", "role", "written"))
    )

    def build_span(turn: Column) -> Column:
        start = (turn.end - turn.length).cast("int")
        return F.struct(
            turn.role.alias("role"), start.alias("start"), turn.length.alias("length")
        )

    return (
        turns.withColumn("text", _escape_markers(F.col("text"), template.markers))
        .withColumn("length", F.length("text"))
        .withColumn("written", F.concat(header, "text", F.lit(template.closing)))
        .withColumn("end", end)
        .groupBy("conv_id", "n_copies")
        .agg(sorted_turns.alias("turns"))
        .select(
            "conv_id",
            F.size("turns").alias("n_turns"),
            "n_copies",
            F.array_join("turns.written", "").alias("text"),
            F.transform("turns", build_span).alias("spans"),
        )
    )
