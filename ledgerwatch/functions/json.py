"""Reading JSON payloads with built-in expressions.

Payloads are parsed once per record with ``from_json`` in strict mode (double
quoted names, no NaN tokens).  Each wanted field is kept as a VARIANT so its
JSON type stays known: a number is told apart from a string holding digits, a
boolean from the text ``"true"``.  Repeated names keep their last value.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
}

_END_MARK = "_end"
# Text that counts as a plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
DIGITS = r"^[0-9]+$"

_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def keep_last_repeat() -> None:
    """Let VARIANT values hold objects that repeat a name, keeping its last value (set on the active session)."""
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_map(value: Column) -> Column:
    """All top-level fields as ``map<string, variant>`` (repeats kept in order)."""
    keep_last_repeat()
    return F.from_json(value, "map<string, variant>", STRICT_JSON)


def decoded(df, cols):
    """Project the decoded columns behind a one-row generator.

    Filters on decoded columns (``reason IS NULL``) would otherwise be pushed
    below the decoding projections with every reference to the parse inlined
    into the condition, repeating the parse many times per row.  A filter is
    not pushed below a generator whose output it reads, so the parse runs
    once per row whatever comes after.
    """
    staged = df.select(*cols)
    # Columns of the record itself pass by the generator: filters on them still reach the scan,
    # and a partitioning on them stays known.
    ids = [c for c in cols if isinstance(c, str) and c in ("topic", "partition", "offset", "timestamp", "key")]
    rest = [c for c in staged.columns if c not in ids]
    out = staged.select(*ids, F.inline(F.array(F.struct(*[F.col(c) for c in rest]))))
    return out.select(*staged.columns)


def with_object_check(df, names, value: str = "value"):
    """Add ``_obj`` (``value`` is exactly one JSON object) and ``_f`` (its named fields as VARIANT when it is).

    The value is parsed once, as the first element of an array that ends with a mark.  Whatever follows
    the object, or a value that is no object, changes the number or kind of elements before the mark.
    The mark is a digest of the value, which no value can hold itself.
    """
    keep_last_repeat()
    fields = ", ".join(f"`{n}` VARIANT" for n in [*names, _END_MARK])
    mark = F.md5(F.col(value).cast("binary"))
    marked = F.concat(F.lit("["), F.col(value), F.lit(f',{{"{_END_MARK}":"'), mark, F.lit('"}]'))
    one = ((F.size("_p") == 2) & F.col("_p")[0].isNotNull()
           & (F.try_variant_get(F.col("_p")[1][_END_MARK], "$", "string") == mark))
    return (df.withColumn("_p", F.from_json(marked, f"array<struct<{fields.replace('` ', '`: ')}>>", STRICT_JSON))
            .withColumn("_obj", F.coalesce(one, F.lit(False)))
            .withColumn("_f", F.when(F.col("_obj"), F.col("_p")[0])).drop("_p"))


def json_type(v: Column) -> Column:
    """JSON type name of a VARIANT field: string, number, boolean, null, object, array."""
    t = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def _is_number(t: Column) -> Column:
    return t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL")


def as_string(v: Column) -> Column:
    """The field when it is a JSON string, else null (absent, null, number, object...)."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def as_number(v: Column) -> Column:
    """A finite double from a JSON number or a string holding a plain decimal number."""
    t = F.schema_of_variant(v)
    s = F.try_variant_get(v, "$", "string")
    d = (
        F.when(_is_number(t), F.try_variant_get(v, "$", "double"))
        .when((t == "STRING") & s.rlike(PLAIN_DECIMAL), s.try_cast("double"))
    )
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def as_integer(v: Column) -> Column:
    """A bigint from a JSON integer or a string of digits."""
    t = F.schema_of_variant(v)
    s = F.try_variant_get(v, "$", "string")
    return (
        F.when(t.isin(*_INTEGER_TYPES), F.try_variant_get(v, "$", "bigint"))
        .when((t == "STRING") & s.rlike(DIGITS), s.try_cast("bigint"))
    )


def is_missing(v: Column) -> Column:
    """The field is absent or JSON null."""
    return v.isNull() | (F.schema_of_variant(v) == "VOID")


def last_wins(entries: Column) -> Column:
    """Drop map entries whose name appears again later (the last repeat wins)."""
    return F.filter(
        entries,
        lambda e, i: ~F.exists(F.slice(entries, i + 2, F.greatest(F.size(entries) - i - 1, F.lit(1))),
                               lambda x: x["key"] == e["key"]) | (i + 1 == F.size(entries)),
    )
