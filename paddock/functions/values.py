"""Column expressions that read loosely typed feed values.

Feed items are parsed into ``map<string, variant>`` so a value keeps its JSON
type: the number 0 and the text "0" stay different, as the feed's consumers
expect. ``extract`` turns each needed field into two plain columns once (its
JSON kind and its text), and every rule below is a small expression over those
two columns, which keeps generated code compact.

"Truthy" follows the feed's convention: present, not null, not false, not 0
and not an empty string.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUMBER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE"]


@dataclass(frozen=True)
class Value:
    """A feed value: its JSON kind (STRING, BIGINT, DECIMAL(p,s), BOOLEAN, VOID, ...), its text, and
    whether it is truthy as sent (``t``) and after trimming text (``tt``)."""

    kind: Column
    text: Column
    t: Column
    tt: Column


def _slot(name: str) -> str:
    """A column-name form of a field name that survives case-insensitive resolution ('hrNo' vs 'hrno')."""
    return "".join("_" + ch.lower() if ch.isupper() else ch for ch in name)


def field(name: str) -> Value:
    """The extracted columns of field ``name`` (see ``extract``)."""
    n = _slot(name)
    return Value(F.col(f"_k_{n}"), F.col(f"_s_{n}"), F.col(f"_t_{n}"), F.col(f"_u_{n}"))


def _is_number(kind: Column) -> Column:
    return kind.isin(*_NUMBER_KINDS) | kind.startswith("DECIMAL")


def _truthy(kind: Column, text: Column) -> Column:
    test = (F.when(kind == "STRING", text != "")
            .when(kind == "BOOLEAN", text == "true")
            .when(_is_number(kind), text.try_cast("double") != 0)
            .when(kind == "VOID", F.lit(False))
            .otherwise(F.lit(True)))
    return kind.isNotNull() & F.coalesce(test, F.lit(False))


def extract(df: DataFrame, names: list[str], map_col: str = "f") -> DataFrame:
    """Add kind, text and truthiness columns for every named field of the map column.

    Two steps, so each field's variant is decoded once and each rule below is
    a small expression over plain columns; absent fields are null and falsy.
    """
    names = list(dict.fromkeys(names))
    first = []
    for n in names:
        v = F.try_element_at(F.col(map_col), F.lit(n))
        first += [F.schema_of_variant(v).alias(f"_k_{_slot(n)}"),
                  F.try_variant_get(v, "$", "string").alias(f"_s_{_slot(n)}")]
    out = df.select("*", *first)
    second = []
    for n in names:
        k, s = F.col(f"_k_{_slot(n)}"), F.col(f"_s_{_slot(n)}")
        second += [_truthy(k, s).alias(f"_t_{_slot(n)}"), _truthy(k, strip(s)).alias(f"_u_{_slot(n)}")]
    return out.select("*", *second)


def drop_extracted(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(("_k_", "_s_", "_t_", "_u_"))])


def strip(text: Column) -> Column:
    """Remove outer white space of every kind (``trim`` only removes spaces)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def is_number(v: Value) -> Column:
    return _is_number(v.kind)


def truthy(v: Value, trimmed: bool = False) -> Column:
    """Present and not null, false, 0 or an empty string (after trimming if asked)."""
    return v.tt if trimmed else v.t


def first_truthy(*values: Value, trimmed: bool = False) -> Value:
    """The first alias that is truthy (a null, falsy value when none is)."""
    kind, text = F.lit(None).cast("string"), F.lit(None).cast("string")
    any_true = F.lit(False)
    for v in reversed(values):
        flag = truthy(v, trimmed)
        kind = F.when(flag, v.kind).otherwise(kind)
        text = F.when(flag, v.text).otherwise(text)
        any_true = flag | any_true
    return Value(kind, text, any_true, any_true)


def text_or(v: Value, default: str | None = "", trim: bool = True) -> Column:
    """Text of a truthy value (trimmed if asked), else ``default``."""
    s = strip(v.text) if trim else v.text
    return F.when(truthy(v, trim), s).otherwise(F.lit(default))


def int_or(v: Value, default: int | None = 0, strings: bool = True) -> Column:
    """An integer from a truthy value, else ``default``.

    A number is truncated toward zero (54.5 gives 54). Text must be an integer
    ("12", " 7 ") unless ``strings`` is false, in which case any text gives the
    default; "54.5" gives the default either way.
    """
    number = F.when(is_number(v), v.text.try_cast("double").try_cast("bigint"))
    parsed = number
    if strings:
        parsed = F.when(v.kind == "STRING", strip(v.text).try_cast("bigint")).otherwise(number)
    value = F.when(truthy(v), parsed)
    return F.coalesce(value.try_cast("int"), F.lit(default).cast("int"))


def count_or(v: Value, default: int | None = 0, strings: bool = True) -> Column:
    """As ``int_or``, but a JSON number with a fraction (12.5, 12.0) gives the default: it is no count."""
    fraction = v.kind.isin("FLOAT", "DOUBLE") | (v.kind.startswith("DECIMAL") & ~v.kind.endswith(",0)"))
    return F.when(F.coalesce(fraction, F.lit(False)), F.lit(default).cast("int")).otherwise(int_or(v, default, strings))


def float_or(v: Value, default: float | None = 0.0) -> Column:
    """A double from a truthy value, else ``default``; truthy text that does not parse gives null."""
    return F.when(truthy(v), strip(v.text).try_cast("double")).otherwise(F.lit(default).cast("double"))


def number_or(v: Value, default: float | None = 0.0) -> Column:
    """A double from a truthy JSON number only; text and everything else give ``default``."""
    return F.when(truthy(v) & is_number(v), v.text.try_cast("double")).otherwise(F.lit(default).cast("double"))


def present_double(v: Value) -> Column:
    """A double from any present, non-null value; null otherwise."""
    return F.when(v.kind.isNotNull() & (v.kind != "VOID"), strip(v.text).try_cast("double"))


def yyyymmdd(v: Value) -> Column:
    """A date from an exact eight-digit YYYYMMDD number or text; null if impossible."""
    s = strip(v.text)
    return F.when(s.rlike(r"^\d{8}$"), F.try_to_date(s, "yyyyMMdd"))


def age_in_years(birth: Column, as_of: str) -> Column:
    """Completed years from ``birth`` to ``as_of``: one less while the birthday has not come yet."""
    a = F.lit(as_of).cast("date")
    years = F.year(a) - F.year(birth)
    before = (F.month(a) < F.month(birth)) | ((F.month(a) == F.month(birth)) & (F.dayofmonth(a) < F.dayofmonth(birth)))
    return (years - F.when(before, 1).otherwise(0)).cast("int")
