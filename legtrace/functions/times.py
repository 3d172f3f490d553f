"""Transfer time parsing.

Exports write times three ways: ``December 1 2025 2:44:59 PM GMT+0``,
``December 01 2025 14:44:59`` and ISO-like ``2025-01-01 00:00:00`` or
``2025-06-18T13:41:57Z``. All are read as wall-clock TIMESTAMP_NTZ values; a
trailing zone is ignored, never applied. Anything else is NULL.

Month-name forms are taken apart with a regular expression and rebuilt with
``try_make_timestamp_ntz`` so parsing never depends on the JVM locale or the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from legtrace.functions.text import _c, trim_ws

# Full English month names, January to December.
MONTHS = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]

# Month-name form: month, day, year, hour, minute, second and an optional AM/PM marker.
_MONTH_TEXT = r"^([A-Za-z]+)\s+(\d{1,2})\s+(\d{4})\s+(\d{1,2}):(\d{2}):(\d{2})(?:\s+([AaPp][Mm]))?$"
_ISO_LIKE = r"^\d{4}-\d{2}-\d{2}([ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?(Z|[+-]\d{2}(:?\d{2})?| ?UTC)?$"


def _without_utc(t: Column) -> Column:
    """The text without a trailing 'UTC' marker (regular expression only when one is there)."""
    return F.when(t.endswith("UTC"), F.regexp_replace(t, r" ?UTC$", "")).otherwise(t)


def is_blank(c: Column | str) -> Column:
    """True when the cell is NULL or only white space."""
    c = _c(c)
    return c.isNull() | (trim_ws(c) == "")


def with_export_time(df, src: str, out: str):
    """Add ``out``, the time cell ``src`` as TIMESTAMP_NTZ (NULL when it is not a time), computed in stages to keep generated code small.

    The trimmed text and its month-name parts are columns of their own, so each
    regular expression runs once per row.
    """
    df = df.withColumn("_tt", trim_ws(F.replace(F.col(src), F.lit(" GMT+0"), F.lit(""))))
    t = F.col("_tt")
    df = df.withColumn("_tn", t.rlike(_MONTH_TEXT))
    named_form = F.col("_tn")

    def part(i: int) -> Column:
        return F.when(named_form, F.regexp_extract(t, _MONTH_TEXT, i).cast("int"))

    df = df.withColumns(
        {
            "_tm": F.when(
                named_form, F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.lower(F.regexp_extract(t, _MONTH_TEXT, 1)))
            ).cast("int"),
            "_td": part(2),
            "_ty": part(3),
            "_th": part(4),
            "_tmi": part(5),
            "_ts": part(6),
            "_tp": F.when(named_form, F.lower(F.regexp_extract(t, _MONTH_TEXT, 7))),
            "_tiso": F.when(~named_form & t.rlike(_ISO_LIKE), _without_utc(t).try_cast("timestamp_ntz")),
        }
    )
    hour, marker = F.col("_th"), F.col("_tp")
    hour24 = F.when(marker == "", F.when(hour <= 23, hour)).when(
        (hour >= 1) & (hour <= 12), (hour % 12) + F.when(marker == "pm", 12).otherwise(0)
    )
    ok = (F.col("_tm") > 0) & (F.col("_tmi") <= 59) & (F.col("_ts") <= 59)
    named = F.when(ok, F.try_make_timestamp_ntz(F.col("_ty"), F.col("_tm"), F.col("_td"), hour24, F.col("_tmi"), F.col("_ts")))
    return df.withColumn(out, F.coalesce(named, F.col("_tiso"))).drop("_tt", "_tn", "_tm", "_td", "_ty", "_th", "_tmi", "_ts", "_tp", "_tiso")
