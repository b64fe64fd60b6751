"""Avro files grouped by the schema they were written with.

Writers of one changelog may be of different versions, and a file shows its fields in
its header alone. Only headers are read here, many at a time, never the records.
"""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

AVRO = "org.apache.spark.sql.avro.AvroFileFormat"
HEADERS_AT_ONCE = 32


def files_by_schema(spark: SparkSession, paths: str | list[str]) -> list[list[str]]:
    """The Avro files under ``paths``, those with equal writer schemas together."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    names = spark.read.format("binaryFile").load(paths).inputFiles()

    def header(name: str) -> tuple[str, str]:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name))
        source = jvm.org.apache.avro.mapred.FsInput(path, conf)
        reader = jvm.org.apache.avro.file.DataFileReader.openReader(source, jvm.org.apache.avro.generic.GenericDatumReader())
        try:
            return reader.getSchema().toString(), path.toString()
        finally:
            reader.close()

    groups = defaultdict(list)
    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        for schema, path in pool.map(header, names):
            groups[schema].append(path)
    return list(groups.values())
