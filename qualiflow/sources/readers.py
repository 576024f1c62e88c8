"""File sources: JSON Lines, Parquet, CSV and "text" (comma-separated text with a header).

Every reader finds all files under the given path, including dated subfolders, and can
capture each row's file URI at the scan into a hidden column (see
``operators.enrich.LINEAGE``). Capturing it at the scan keeps lineage right after caches
and shuffles, where ``input_file_name()`` would return "".
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from ..functions.text import file_uri
from ..operators.enrich import LINEAGE
from ..operators.validate import quote
from ..spec import SOURCE_FORMATS, SpecError

CORRUPT = "_corrupt_record"

# Timestamps without a time zone are written and read back with all six fraction digits.
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def text_schema(*names: str, corrupt: bool = False) -> StructType:
    """An all-STRING schema, optionally with the malformed-line column last."""
    fields = [StructField(n, StringType()) for n in names]
    if corrupt:
        fields.append(StructField(CORRUPT, StringType()))
    return StructType(fields)


def with_lineage(df: DataFrame) -> DataFrame:
    """Append each row's file URI, spelled ``file:///PATH``, as the hidden lineage column."""
    return df.select("*", file_uri(F.col("_metadata.file_path")).alias(LINEAGE))


def read_json(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    values_as_text: bool = False,
    lineage: bool = False,
) -> DataFrame:
    """JSON Lines, one row per non-empty line; a line that is not exactly one JSON object
    keeps its text in ``_corrupt_record`` and has no other value.

    With ``values_as_text`` every scalar is read as the text it was written with (``45``,
    ``30.0``, ``-3``), so type rules see what the sender wrote whatever the other files
    hold. A declared ``schema`` skips inference and ignores keys it does not name.
    """
    if schema is None:
        reader = spark.read.option("recursiveFileLookup", "true").option("columnNameOfCorruptRecord", CORRUPT)
        inferred = reader.option("primitivesAsString", str(values_as_text).lower()).json(path).schema
        # Inference sorts fields by name; keep the data columns first.
        schema = StructType([f for f in inferred if f.name != CORRUPT]).add(CORRUPT, StringType())
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    return parse_json_lines(with_lineage(lines) if lineage else lines, schema)


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let Spark's JSON checks accept objects that name a key twice, as the grammar does."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def is_json_object(line: Column) -> Column:
    """Whether a line is exactly one JSON object by the JSON grammar, blanks around it aside.

    Spark's parsers read the first value and ignore what follows. Inside brackets and as a
    member's value, text after the object makes the whole malformed. Repeated keys are fine
    once :func:`allow_repeated_keys` was called; a key of over 50,000 characters is not, as
    Spark's parser refuses it.
    """
    alone = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]"))).isNotNull()
    member = F.try_parse_json(F.concat(F.lit('{"k":'), line, F.lit("}"))).isNotNull()
    return F.coalesce(line.rlike(r"^[ \t\r\n]*\{") & alone & member, F.lit(False))


def parse_json_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Rows of a text source's ``value`` column, batch or stream, with the fields of
    ``schema``; other columns are kept behind them. Repeated keys are allowed."""
    allow_repeated_keys(lines.sparkSession)
    fine, line = is_json_object(F.col("value")), F.col("value")
    wanted = schema if CORRUPT in schema.names else StructType([*schema, StructField(CORRUPT, StringType())])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT}
    parsed = lines.where(F.length(line) > 0).select(
        F.from_json(F.when(fine, line), wanted, options).alias("_row"),
        F.when(~fine, line).alias("_malformed"),
        *[c for c in lines.columns if c != "value"],
    )
    row = F.col("_row")
    fields = [F.coalesce("_malformed", row[n]).alias(n) if n == CORRUPT else row[n].alias(n) for n in schema.names]
    return parsed.select(*fields, *[c for c in lines.columns if c != "value"])


def parse_csv_lines(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rows of a ``value`` column of CSV lines without their header, read as ``read_csv``
    reads a file; other columns are kept behind the fields. Lines of blanks give no row."""
    fields = ", ".join(f"{quote(n)} string" for n in names)
    row = F.from_csv("value", fields, {"mode": "PERMISSIVE", "escape": '"'})
    others = [c for c in lines.columns if c != "value"]
    return lines.where(F.col("value").rlike(r"[^\x00-\x20]")).select(row.alias("_row"), *others).select("_row.*", *others)


def read_csv(spark: SparkSession, path: str, lineage: bool = False, line_breaks: bool = True) -> DataFrame:
    """CSV with a header line in every file; all columns are text.

    Quoted fields lose their quotes and keep inner spaces and line breaks, a doubled quote
    inside is one; empty fields, quoted or not, are NULL; missing trailing fields are NULL and
    extra fields are dropped.

    Where quoted fields can hold line breaks, only the start of a file tells which breaks end
    a row, so each file is read by one task. For files known to hold none, ``line_breaks=False``
    lets large files be split.
    """
    df = (
        spark.read.option("recursiveFileLookup", "true")
        .option("header", "true")
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("multiLine", str(line_breaks).lower())
        .csv(path)
    )
    return with_lineage(df) if lineage else df


def _declared(value: Column | None, held: DataType | None, wanted: DataType) -> Column:
    if value is None or held is None:
        return F.lit(None).cast(wanted)
    if not isinstance(wanted, StructType):
        return value.cast(wanted) if held == wanted else value.try_cast(wanted)
    if not isinstance(held, StructType):
        return F.lit(None).cast(wanted)
    types = {f.name: f.dataType for f in held}
    parts = [_declared(value[f.name] if f.name in types else None, types.get(f.name), f.dataType).alias(f.name) for f in wanted]
    return F.when(value.isNotNull(), F.struct(*parts))


def as_declared(df: DataFrame, schema: StructType | str) -> DataFrame:
    """The columns of ``schema``, by name and with its types, also inside objects.

    Text becomes a number where it spells one and NULL elsewhere; columns that ``df`` lacks
    are NULL. Rules should judge the text before it is turned into other types.
    """
    wanted = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    held = {f.name: f.dataType for f in df.schema}
    return df.select(*[_declared(F.col(quote(f.name)) if f.name in held else None, held.get(f.name), f.dataType).alias(f.name) for f in wanted])


def read_parquet(spark: SparkSession, path: str, lineage: bool = False, nested: bool = False) -> DataFrame:
    """A Parquet table with its partition columns. ``nested`` finds files in subfolders of
    any name instead, and then no folder name becomes a column."""
    df = spark.read.option("recursiveFileLookup", str(nested).lower()).parquet(path)
    return with_lineage(df) if lineage else df


def read_source(
    spark: SparkSession,
    path: str,
    fmt: str | None = "json",
    schema: StructType | None = None,
    lineage: bool = False,
    values_as_text: bool = False,
) -> DataFrame:
    """Read one source by format name, in any letter case; NULL means json.

    "text" is an alias of CSV with a header, not a line reader. Other names raise SpecError.
    """
    name = (fmt or "json").lower()
    if name not in SOURCE_FORMATS:
        raise SpecError(f"unsupported source format {fmt!r}")
    if name == "json":
        return read_json(spark, path, schema=schema, values_as_text=values_as_text, lineage=lineage)
    if name == "parquet":
        return read_parquet(spark, path, lineage=lineage)
    return read_csv(spark, path, lineage=lineage)


def read_written(spark: SparkSession, path: str, fmt: str, schema: StructType) -> DataFrame:
    """Read back a folder this engine wrote, with the schema it was written with.

    For JSON Lines, fields left out (NULL) come back as NULL and a ``_corrupt_record``
    field written as data stays data (the reader's own malformed-line column is renamed).
    """
    if fmt == "parquet":
        return spark.read.parquet(path)
    return (
        spark.read.schema(schema)
        .option("columnNameOfCorruptRecord", "_unparsed_line_")
        .option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT)
        .json(path)
    )
