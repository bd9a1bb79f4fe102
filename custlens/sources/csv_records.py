"""The CSV export as a table of records: one row per record of the delivered files.

Records arrive as bytes in the export's code page, with the ``file_name`` they stand in and
a ``line_no`` that keeps their order. The first record of a file is its header; columns go
by name, so files may order them differently, have more of them, or come in several parts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.schemas import EXTRACT_SCHEMAS
from custlens.session import stored
from custlens.sources.csv import ENCODING, FILE_NAMES, NULL_TOKENS

DIALECT = {"sep": ";", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
# Name of each extract in the export.
EXPORT_NAMES = {t: FILE_NAMES.get(t, t).removesuffix(".csv") for t in EXTRACT_SCHEMAS}


def _fields(record: str, width: int) -> F.Column:
    """The fields of a record as a struct of ``width`` texts, null where the record is shorter."""
    names = ", ".join(f"c{i} string" for i in range(width))
    return F.from_csv(F.decode(record, ENCODING), names, DIALECT)


def file_headers(records: DataFrame) -> DataFrame:
    """``country_code``, ``extract``, ``file_name``, ``header_line`` and column ``names`` per file."""
    records.sparkSession.conf.set("spark.sql.legacy.javaCharsets", "true")
    first = records.groupBy("country_code", "extract", "file_name").agg(
        F.min("line_no").alias("header_line"), F.min_by("record", "line_no").alias("record")
    )
    # Column names hold no separators, so plain splitting and unquoting reads a header.
    names = F.transform(F.split(F.decode("record", ENCODING), ";"), lambda c: F.regexp_replace(c, '^"|"$', ""))
    return stored(first.select("country_code", "extract", "file_name", "header_line", names.alias("names")), "file_headers")


def missing_inputs(headers: DataFrame, needs: Mapping[str, Sequence[str]]) -> dict[str, str | None]:
    """For each market, what it lacks of the tables and columns in ``needs`` (None: nothing).

    One row per market and extract reaches the driver, whatever the number of files.
    """
    lacking = F.lit(None).cast("array<string>")
    for table, columns in needs.items():
        needed = F.array(*[F.lit(c) for c in columns])
        lacking = F.when(F.col("extract") == EXPORT_NAMES[table], F.array_except(needed, "names")).otherwise(lacking)
    found = headers.withColumn("lacking", F.explode_outer(lacking)).groupBy("country_code", "extract").agg(
        F.sort_array(F.collect_set("lacking")).alias("lacking")
    )
    markets: dict[str, dict[str, list[str]]] = {}
    for row in found.filter("country_code is not null").collect():
        markets.setdefault(row["country_code"], {})[row["extract"]] = row["lacking"]
    out = {}
    for market, extracts in sorted(markets.items()):
        faults = []
        for name in (EXPORT_NAMES[t] for t in needs):
            if name not in extracts:
                faults.append(f"no file of {name}")
            elif extracts[name]:
                faults.append(f"{name} lacks {', '.join(extracts[name])}")
        out[market] = "; ".join(faults) or None
    return out


def extract_from_records(records: DataFrame, headers: DataFrame, table: str) -> DataFrame:
    """One extract in its declared schema; columns that a file lacks are null."""
    schema = EXTRACT_SCHEMAS[table]
    own = headers.filter(F.col("extract") == EXPORT_NAMES[table])
    width = own.agg(F.max(F.size("names"))).first()[0] or 1
    given = [f for f in schema.fields if f.name not in ("line_no", "country_code")]
    places = own.select("country_code", "file_name", "header_line", *[F.array_position("names", f.name).cast("int").alias(f"at_{f.name}") for f in given])
    rows = records.filter(F.col("extract") == EXPORT_NAMES[table]).select("line_no", "country_code", "file_name", "record")
    rows = rows.join(places, ["country_code", "file_name"]).filter(F.col("line_no") > F.col("header_line"))
    parsed = rows.withColumn("_row", _fields("record", width))
    parsed = parsed.withColumn("_values", F.array(*[F.col(f"_row.c{i}") for i in range(width)]))

    def value(field) -> F.Column:
        text = F.get("_values", F.col(f"at_{field.name}") - 1)
        text = F.when(~text.isin(*NULL_TOKENS), text)
        return text.try_cast(field.dataType).alias(field.name)

    return parsed.select("line_no", "country_code", *map(value, given))
