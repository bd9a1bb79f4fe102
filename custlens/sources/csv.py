"""The nightly CSV export: ``;``-separated, CP850-encoded files with a header line.

Layout under a data root, one folder per market::

    {root}/{market}/customer_addresses.csv
    {root}/{market}/customer_transactions.csv
    {root}/{market}/customer_emails.csv
    {root}/{market}/advertising_data.csv
    {root}/{market}/email_preferences.csv
    {root}/customer_groups/customer_groups_{market}.csv

Each market is read on its own and the markets are unioned by column name, because a
schema binds CSV columns by position and files with different column orders would be
misaligned. Every field is read as text; the declared types are applied afterwards with
non-throwing casts, and the usual missing-value tokens become null.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from custlens.schemas import EXTRACT_SCHEMAS, delivered_columns
from custlens.sources.extracts import Extracts, MissingColumnsError

ENCODING = "cp850"

# File name of each extract inside a market folder.
FILE_NAMES: dict[str, str] = {
    "customer_addresses": "customer_addresses.csv",
    "customer_transactions": "customer_transactions.csv",
    "customer_emails": "customer_emails.csv",
    "advertising_contacts": "advertising_data.csv",
    "email_preferences": "email_preferences.csv",
}

# Text read as missing, as common spreadsheet and dataframe exports write it.
NULL_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Every character the CP850 code page can encode, derived from the codec itself.
_CP850_CHARS = bytes(range(256)).decode(ENCODING)


def _char_class(chars: str) -> str:
    return "".join(f"\\x{{{ord(c):x}}}" for c in chars)


_UNENCODABLE = f"[^{_char_class(_CP850_CHARS)}]"


def csv_reader(reader: DataFrameReader, multi_line: bool = True) -> DataFrameReader:
    """A reader in the export dialect; every field arrives as text. Without ``multi_line``
    a file is split over tasks, and no field may hold a line break."""
    return (
        reader.format("csv")
        .option("header", True)
        .option("sep", ";")
        .option("encoding", ENCODING)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("inferSchema", False)
        # Columns bind by position: a part file with another header fails instead of being misread.
        .option("enforceSchema", False)
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
    )


def csv_writer(writer: DataFrameWriter) -> DataFrameWriter:
    """A writer in the export dialect. Null and empty text are both written as empty fields."""
    return (
        writer.format("csv")
        .option("header", True)
        .option("sep", ";")
        .option("encoding", ENCODING)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
    )


def guard_encodable(df: DataFrame) -> DataFrame:
    """Fail the write, rather than write ``?``, when a text value has a character CP850
    cannot encode."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.simpleString() == "string":
            c = F.when(
                c.rlike(_UNENCODABLE),
                F.raise_error(F.concat(F.lit(f"{f.name}: text not encodable as {ENCODING}: "), c)),
            ).otherwise(c).alias(f.name)
        out.append(c)
    return df.select(out)


def extract_file(root: str, table: str, market: str) -> str:
    if table == "customer_groups":
        return os.path.join(root, "customer_groups", f"customer_groups_{market}.csv")
    return os.path.join(root, market, FILE_NAMES[table])


def _nullify(c, tokens: Iterable[str]):
    return F.when(c.isin(*tokens), F.lit(None)).otherwise(c)


def read_csv_extract(
    spark: SparkSession,
    root: str,
    table: str,
    markets: Iterable[str],
    null_tokens: Iterable[str] = NULL_TOKENS,
    needed: Iterable[str] | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """One extract over the given markets, conformed to the declared schema.

    A market's extract may be one file or a folder of part files with the same header; a part
    with another one fails the read. ``line_no`` is unique
    within a market and increases with the line position within a file; ``country_code`` is
    the market. ``needed`` names the columns that every file must have (default: all that
    the export delivers); others are null where they are absent. Set ``multi_line`` for
    exports with line breaks in quoted fields: each file is then read by one task.
    """
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    schema = EXTRACT_SCHEMAS[table]
    tokens = list(null_tokens)
    parts = []
    for market in markets:
        raw = csv_reader(spark.read, multi_line).load(extract_file(root, table, market))
        missing = [c for c in (delivered_columns(table) if needed is None else needed) if c not in raw.columns]
        if missing:
            raise MissingColumnsError(table, missing)
        cols = [F.monotonically_increasing_id().alias("line_no"), F.lit(market).alias("country_code")]
        for f in schema.fields:
            if f.name in ("line_no", "country_code"):
                continue
            text = _nullify(F.col(f.name), tokens) if f.name in raw.columns else F.lit(None).cast("string")
            cols.append(text.try_cast(f.dataType).alias(f.name) if f.dataType.simpleString() != "string"
                        else text.alias(f.name))
        parts.append(raw.select(cols))
    if not parts:
        raise ValueError("no markets given")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_csv_extracts(
    spark: SparkSession,
    root: str,
    markets: Iterable[str],
    tables: Iterable[str] | Mapping[str, Iterable[str]] = tuple(EXTRACT_SCHEMAS),
    multi_line: bool = False,
) -> Extracts:
    """The named extracts of the given markets from the CSV export under ``root``; a mapping
    gives the columns that each must have."""
    markets = list(markets)
    needs = tables if isinstance(tables, Mapping) else dict.fromkeys(tables)
    return Extracts(**{t: read_csv_extract(spark, root, t, markets, needed=c, multi_line=multi_line) for t, c in needs.items()})
