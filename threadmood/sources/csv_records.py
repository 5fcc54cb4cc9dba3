"""Raw CSV records, for jobs that must round-trip every value unchanged."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType, TimestampNTZType

from threadmood.functions.evaluation import prevent_filter_pushdown
from threadmood.functions.times import format_instant, parse_instant
from threadmood.schemas import TIMESTAMP
from threadmood.sources.csv_text import parse_field, quote, split_fields, unquote

# Latin-1 maps each byte to one character, so text in any encoding can be edited losslessly.
_BYTE_CHARSET = "ISO-8859-1"


@dataclass(frozen=True)
class Records:
    """Raw records that share a header. They are parsed for keys, never rebuilt from parsed values.

    Attributes:
        names: the column names, which may be empty or duplicated. Lookups use the first match.
        rows: each ``record`` without its line ending, and its position in file order, ``place``.
    """

    names: tuple[str, ...]
    rows: DataFrame

    @classmethod
    def of(cls, df: DataFrame, names: Sequence[str] | None = None) -> "Records":
        """Serialize a DataFrame in row order, with empty fields for any ``names`` it lacks."""
        names = tuple(df.columns if names is None else names)
        dtypes = {field.name: field.dataType for field in df.schema}
        texts = [
            _written(name, dtypes[name]) if name in dtypes else F.lit("")
            for name in names
        ]
        position = F.monotonically_increasing_id() + 1
        record = F.concat_ws(",", *map(quote, texts))
        return cls(names, df.select(position.alias("place"), record.alias("record")))

    def with_rows(self, df: DataFrame) -> "Records":
        """Return a copy with the same header and the rows of ``df``."""
        return replace(self, rows=df.select("place", "record"))

    def in_file_order(self) -> "Records":
        """Return the records sorted by ``place``."""
        return self.with_rows(self.rows.orderBy("place"))

    def parsed(self, schema: StructType, *leading: str) -> DataFrame:
        """Return the ``leading`` columns of ``rows``, followed by the parsed ``schema`` fields.

        A field is null if it is empty, missing or cannot be parsed as its type.
        """
        df = self.rows.withColumn("fields", split_fields(F.col("record")))
        texts = F.array(*(self._text(name) for name in schema.names))
        values = (
            _parse_column(F.col("texts")[index], field)
            for index, field in enumerate(schema)
        )
        return df.withColumn("texts", prevent_filter_pushdown(texts)).select(
            *leading, *values
        )

    def _text(self, name: str) -> Column:
        return (
            unquote(F.get("fields", self.names.index(name)))
            if name in self.names
            else F.lit("")
        )

    def under(self, names: Sequence[str]) -> "Records":
        """Align the records to a header that is a superset of their columns, in any order."""
        names, record = tuple(names), F.col("record")
        if names == self.names:
            return self
        if names[: len(self.names)] == self.names:
            num_missing = len(names) - F.size(split_fields(record))
            aligned = F.concat(record, F.repeat(F.lit(","), num_missing))
        else:
            index_by_column = {
                column: index for index, column in enumerate(_columns(self.names))
            }
            source_indexes = F.lit(
                [index_by_column.get(column, -1) for column in _columns(names)]
            )
            aligned = F.transform(
                source_indexes, lambda index: F.get("bytewise", index)
            )
            aligned = _from_latin1(F.array_join(aligned, ",", ""))
        df = self.rows.withColumn("bytewise", split_fields(_to_latin1(record)))
        return Records(names, df.select("place", aligned.alias("record")))

    def followed_by(self, other: "Records") -> "Records":
        """Union with ``other`` under a merged header, positioning its records after these."""
        names = merge_headers(self.names, other.names)
        max_position = self.rows.agg(F.max("place")).first()[0] or 0
        appended_df = other.under(names).rows.withColumn(
            "place", F.col("place") + max_position
        )
        return Records(names, self.under(names).rows.union(appended_df))

    def edited(self, updaters: Mapping[str, Callable[[Column], Column]]) -> Column:
        """Return the ``record`` column with the given fields updated and all others unchanged.

        Args:
            updaters: per column, a function from the field's text to new text, or null to keep it.
        """

        def update(field: Column, index: Column) -> Column:
            text = unquote(field)
            cases = (
                F.when(index == self.names.index(n), fn(text))
                for n, fn in updaters.items()
            )
            new_text = F.coalesce(*cases, F.lit(None).cast("string"))
            return F.when(new_text.isNotNull(), _to_latin1(quote(new_text))).otherwise(
                field
            )

        fields = split_fields(_to_latin1(F.col("record")))
        padding = F.array_repeat(F.lit(""), len(self.names) - F.size(fields))
        return _from_latin1(
            F.array_join(F.transform(F.concat(fields, padding), update), ",")
        )


def merge_headers(names: Sequence[str], other_names: Sequence[str]) -> tuple[str, ...]:
    """Return ``names`` followed by any additional columns in ``other_names``."""
    return tuple(
        name for name, _ in dict.fromkeys([*_columns(names), *_columns(other_names)])
    )


def _columns(names: Sequence[str]) -> list[tuple[str, int]]:
    """Pair each name with its occurrence index to disambiguate duplicates."""
    return [(name, names[:index].count(name)) for index, name in enumerate(names)]


def _parse_column(raw: Column, field: StructField) -> Column:
    dtype = field.dataType
    return (
        parse_instant(raw) if dtype == TIMESTAMP else parse_field(raw, dtype)
    ).alias(field.name)


def _written(name: str, dtype: DataType) -> Column:
    value = F.col("`" + name.replace("`", "``") + "`")
    if dtype == TimestampNTZType():
        return format_instant(
            F.concat(value.cast("string"), F.lit("Z")).cast("timestamp")
        )
    return format_instant(value) if dtype == TIMESTAMP else value.cast("string")


def _to_latin1(text: Column) -> Column:
    return F.decode(text.cast("binary"), _BYTE_CHARSET)


def _from_latin1(text: Column) -> Column:
    return F.encode(text, _BYTE_CHARSET).cast("string")
