"""Reading and writing the four changelogs with an explicit schema; nothing is inferred.

The serving side writes JSON and Avro records whose fields are named in camel case
(``adAnnouncementId``). Both spellings of a known field are read as the same field.
A record whose ``value`` holds any other field is rejected: a misspelt constraint
would otherwise be a missing one, and the rule would reach everybody. The Avro files of
a changelog may come from writers with different schemas; each is read with its own.

Records of a partitioned topic are numbered within their partition. Both numbers
together make up ``seq``, so equal offsets in two partitions stay two records.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.functions.keys import record_number
from adlens.schemas import VALUES, log_schema
from adlens.sources.avro_files import AVRO, files_by_schema

CORRUPT = "_corrupt_record"
UNKNOWN_FIELD = "_unknown_field"
ORIGINAL = "_original"
MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def log_path(data_dir: str, log: str) -> str:
    """Path of a changelog inside a data folder laid out as ``<log>_log.parquet``."""
    return f"{data_dir.rstrip('/')}/{log}_log.parquet"


def service_name(name: str) -> str:
    """A field's name in the service's records: ``ad_partner_id`` is ``adPartnerId``."""
    return re.sub("_(.)", lambda m: m.group(1).upper(), name)


def _names(field: T.StructField) -> list[str]:
    return list(dict.fromkeys((field.name, service_name(field.name))))


def _both_spellings(kind: T.DataType) -> T.DataType:
    """A struct type with every field under each of its names."""
    if not isinstance(kind, T.StructType):
        return kind
    return T.StructType([T.StructField(name, _both_spellings(f.dataType)) for f in kind for name in _names(f)])


def _one_spelling(value: Column, kind: T.DataType, read: T.DataType | None = None) -> Column:
    """A value read as ``read`` (by default with both spellings), under the names of ``kind``; a null struct stays null."""
    if not isinstance(kind, T.StructType):
        return value
    read, fields = read or _both_spellings(kind), []
    for f in kind:
        spelt = [_one_spelling(value[n], f.dataType, read[n].dataType) for n in _names(f) if n in read.names]
        fields.append((F.coalesce(*spelt) if spelt else F.lit(None).cast(f.dataType)).alias(f.name))
    return F.when(value.isNotNull(), F.struct(*fields))


def _known(read: T.DataType, kind: T.DataType) -> bool:
    """Whether every field of ``read`` is one of ``kind``, with the same type."""
    if isinstance(read, T.StructType) and isinstance(kind, T.StructType):
        kinds = {n: f.dataType for f in kind for n in _names(f)}
        return all(f.name in kinds and _known(f.dataType, kinds[f.name]) for f in read)
    if isinstance(read, T.ArrayType) and isinstance(kind, T.ArrayType):
        return _known(read.elementType, kind.elementType)
    return read == kind


def _other_keys(text: Column, kind: T.StructType) -> Column:
    """Whether a JSON object, or a struct within it, has a field that ``kind`` lacks."""
    known = F.array(*[F.lit(n) for f in kind for n in _names(f)])
    found = F.coalesce(F.size(F.array_except(F.json_object_keys(text), known)) > 0, F.lit(False))
    for f in kind:
        if isinstance(f.dataType, T.StructType):
            for n in _names(f):
                found = found | _other_keys(F.get_json_object(text, f"$.{n}"), f.dataType)
    return found


def _from_json(lines: DataFrame, log: str) -> DataFrame:
    """Typed records from rows whose ``value`` is JSON text."""
    kind, text = VALUES[log], F.col("value")
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
    parsed = lines.withColumn("_parsed", F.from_json(text, _both_spellings(kind).add(CORRUPT, "string"), options))
    unread = text.isNotNull() & (F.col("_parsed").isNull() | F.col("_parsed")[CORRUPT].isNotNull())
    return parsed.select(
        "key",
        "ts",
        "seq",
        F.when(text.isNotNull(), _one_spelling(F.col("_parsed"), kind)).alias("value"),
        F.coalesce(F.col(CORRUPT), F.when(unread, text)).alias(CORRUPT),
        _other_keys(text, kind).alias(UNKNOWN_FIELD),
        F.coalesce(text, F.col(CORRUPT)).alias(ORIGINAL),
    )


def typed_records(records: DataFrame, log: str) -> DataFrame:
    """Records of a changelog from any source, batch or stream, in the rows that ``read_log`` gives.

    ``value`` is a struct with fields of any spelling, or JSON text. A value whose type
    has other fields than the changelog is checked record by record. Records without
    ``seq`` are numbered by ``partition`` and ``offset``.
    """
    number = F.col("seq") if "seq" in records.columns else record_number("partition", "offset")
    rows = records.select(F.col("key").cast("string").alias("key"), F.col("ts").cast("timestamp").alias("ts"), number.cast("long").alias("seq"), "value")
    read, value = rows.schema["value"].dataType, F.col("value")
    if isinstance(read, T.StructType) and _known(read, VALUES[log]):
        same = _one_spelling(value, VALUES[log], read).alias("value")
        nothing = F.lit(None).cast("string").alias(CORRUPT)
        return rows.select("key", "ts", "seq", same, nothing, F.lit(False).alias(UNKNOWN_FIELD), F.to_json(value).alias(ORIGINAL))
    text = F.to_json(value) if isinstance(read, T.StructType) else value.cast("string")
    return _from_json(rows.withColumn("value", text).withColumn(CORRUPT, F.lit(None).cast("string")), log)


def _read_avro(spark: SparkSession, paths: str | list[str], log: str) -> DataFrame:
    found = []
    for files in files_by_schema(spark, paths):
        written = spark.read.format(AVRO).load(files[0]).schema
        found.append(typed_records(spark.read.format(AVRO).schema(written).load(files), log))
    return reduce(DataFrame.unionByName, found) if found else typed_records(spark.createDataFrame([], log_schema(log)), log)


def _lines_schema() -> str:
    return f"key string, ts timestamp, seq long, value string, {CORRUPT} string"


def read_log(spark: SparkSession, path: str | list[str], log: str, fmt: str = "parquet") -> DataFrame:
    """Read one changelog under its fixed envelope schema.

    ``fmt`` is ``parquet``, ``json`` or ``avro``. From JSON and Avro the rows also
    carry their original value and what is wrong with it, so that a wrongly typed
    or misspelt constraint becomes a rejected record rather than a silently null
    list. Each Avro file is read with the schema of its own writer.
    """
    if fmt == "parquet":
        return spark.read.schema(log_schema(log)).parquet(path)
    if fmt == "json":
        return _from_json(spark.read.schema(_lines_schema()).option("columnNameOfCorruptRecord", CORRUPT).json(path), log)
    if fmt == "avro":
        return _read_avro(spark, path, log)
    raise ValueError(f"unknown changelog format: {fmt}")


def _is_file(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


FILES_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def read_log_stream(
    spark: SparkSession, source: str, log: str, max_files_per_trigger: int | None = None, fmt: str = "parquet"
) -> DataFrame:
    """A changelog folder (or a single file) read as a stream.

    An Avro stream gives the names of new files alone, as their schemas differ; every
    batch of either kind becomes records through ``batch_records``.
    """
    schema = {"parquet": log_schema(log), "json": _lines_schema(), "avro": FILES_SCHEMA}[fmt]
    reader = spark.readStream.format("binaryFile" if fmt == "avro" else fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "json":
        reader = reader.option("columnNameOfCorruptRecord", CORRUPT)
    if _is_file(spark, source):
        source, name = source.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    rows = reader.load(source)
    if fmt == "avro":
        return rows.select("path")
    return _from_json(rows, log) if fmt == "json" else rows


def batch_records(batch: DataFrame, log: str) -> DataFrame:
    """The records of one batch of ``read_log_stream``."""
    if batch.columns != ["path"]:
        return batch
    return _read_avro(batch.sparkSession, [r["path"] for r in batch.collect()], log)


def service_type(kind: T.DataType) -> T.DataType:
    """A record type under the service's field names."""
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(kind.elementType)
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(service_name(f.name), service_type(f.dataType)) for f in kind])
    return kind


def write_log(records: DataFrame, path: str, log: str, fmt: str = "parquet") -> None:
    """Append records to a changelog; JSON and Avro records get the service's field names."""
    if fmt == "parquet":
        records.write.mode("append").parquet(path)
        return
    named = records.withColumn("value", F.col("value").cast(service_type(VALUES[log])))
    writer = named.write.mode("append").format(AVRO if fmt == "avro" else fmt)
    option = ("timestampFormat", MICROS) if fmt == "json" else ("compression", "deflate")
    writer.option(*option).save(path)


def read_logs(spark: SparkSession, data_dir: str, logs=("client", "rule", "ad", "partner")) -> dict[str, DataFrame]:
    """Read several changelogs of one data folder."""
    return {log: read_log(spark, log_path(data_dir, log), log) for log in logs}


def corrupt_flag(df: DataFrame) -> Column:
    """Column telling whether a row failed to parse (always false for typed sources)."""
    return F.col(CORRUPT).isNotNull() if CORRUPT in df.columns else F.lit(False)


def unknown_field_flag(df: DataFrame) -> Column:
    """Column telling whether a row's value holds an unknown field (always false for typed sources)."""
    return F.col(UNKNOWN_FIELD) if UNKNOWN_FIELD in df.columns else F.lit(False)


def original_value(df: DataFrame) -> Column:
    """A row's value as JSON text, as it was written."""
    return F.col(ORIGINAL) if ORIGINAL in df.columns else F.to_json("value")
