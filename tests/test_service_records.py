"""Changelogs in the service's own record format. All records are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F
from adlens.plans import changelogs, inputs
from adlens.schemas import LOGS
from adlens.sources.changelog import log_path, read_log, write_log
from adlens.sources.ingest import valid_raw


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _record(seq, **rule):
    value = {"id": f"r{seq}", "name": "x", "adAnnouncementId": "a1", "rule": rule}
    return {"key": f"r{seq}", "ts": "2026-03-01T00:00:00Z", "seq": seq, "value": value}


def _write(folder, records):
    path = f"{folder}/rules.json"
    with open(path, "w") as fh:
        fh.write("\n".join(json.dumps(r) for r in records))
    return path


def test_a_misspelt_constraint_never_widens_a_rule(spark, scratch):
    records = [
        _record(1, cityConstraint=["Turku"], ageConstraint=[18, 25]),
        _record(2, cityConstraints=["Turku"]),
        _record(3, CityConstraint=["Turku"]),
        _record(4, ageConstraint=["young"]),
        _record(5),
        {**_record(6), "value": {"id": "r6", "colour": "red"}},
        {**_record(7), "value": "text"},
    ]
    clean = changelogs.ingest_log(spark, _write(scratch, records), "rule", f"{scratch}/out", fmt="json")
    rules = {r.seq: (r.ad_announcement_id, r.has_rule, r.city_constraint, r.age_constraint) for r in clean.collect()}
    assert rules == {1: ("a1", True, ["Turku"], [18, 25]), 5: ("a1", True, None, None)}
    rejects = {r.seq: r for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()}
    assert {s: r.reason for s, r in rejects.items()} == {
        2: "unknown_field", 3: "unknown_field", 4: "unreadable", 6: "unknown_field", 7: "unreadable"
    }
    assert "cityConstraints" in rejects[2].value


@pytest.mark.parametrize("fmt", ["json", "avro"])
def test_a_dump_gives_back_every_valid_record(spark, odd, scratch, fmt):
    for log in LOGS:
        write_log(read_log(spark, log_path(odd, log), log), f"{scratch}/dump/{log}", log, fmt)
    report = changelogs.import_dump(spark, {log: f"{scratch}/dump/{log}" for log in LOGS}, fmt, f"{scratch}/out")
    for log in LOGS:
        expected = valid_raw(inputs.raw(spark, odd, log)).distinct()
        assert _same(inputs.raw(spark, f"{scratch}/out", log), expected)
        valid = report.where((F.col("log") == log) & F.col("reason").isNull())
        assert _same(valid.select("key", "ts", "seq", log), expected)
    assert _same(report.where("reason is not null").select("log", "seq", "key", "ts", "reason"), changelogs.ingest_rejects(spark, odd))


def test_an_avro_dump_shows_misspelt_fields_too(spark, scratch):
    lines = spark.read.json(_write(scratch, [_record(1, cityConstraint=["Turku"]), _record(2, cityConstraints=["Turku"])]))
    typed = lines.withColumn("ts", F.to_timestamp("ts"))
    typed.coalesce(1).write.format("org.apache.spark.sql.avro.AvroFileFormat").save(f"{scratch}/rules")
    clean = changelogs.ingest_log(spark, f"{scratch}/rules", "rule", f"{scratch}/out", fmt="avro")
    assert [(r.seq, r.city_constraint) for r in clean.collect()] == [(1, ["Turku"])]
    assert [(r.seq, r.reason) for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()] == [(2, "unknown_field")]


def test_avro_changelogs_are_packed_closely(spark, sf0001, scratch):
    write_log(read_log(spark, log_path(sf0001, "rule"), "rule"), f"{scratch}/rule", "rule", "avro")
    files = spark.read.format("binaryFile").load(f"{scratch}/rule")
    assert all(b"avro.codec\x0edeflate" in bytes(row.content) for row in files.select("content").collect())


@pytest.mark.parametrize("misspelt_first", [True, False])
def test_every_avro_file_shows_its_own_misspelt_fields(spark, scratch, misspelt_first):
    # Writers of different versions, each with files of their own; the last one has a wrongly typed field.
    records = [[_record(1, cityConstraint=["Turku"])], [_record(2, cityConstraints=["Turku"])], [_record(3, cityConstraint="Turku")], [_record(4)]]
    records[3][0]["value"]["rule"] = None
    for i, some in enumerate(records[::-1] if misspelt_first else records):
        typed = spark.read.json(_write(scratch, some)).withColumn("ts", F.to_timestamp("ts"))
        if "rule" not in typed.schema["value"].dataType.names:
            typed = typed.withColumn("value", F.struct("value.id", "value.name", "value.adAnnouncementId"))
        typed.coalesce(1).write.mode("append").format("org.apache.spark.sql.avro.AvroFileFormat").save(f"{scratch}/rules/part {i}=x")
    folders = f"{scratch}/rules/*"
    clean = changelogs.ingest_log(spark, folders, "rule", f"{scratch}/out", fmt="avro")
    assert sorted((r.seq, r.city_constraint) for r in clean.collect()) == [(1, ["Turku"]), (4, None)]
    rejects = spark.read.parquet(f"{scratch}/out/quarantine").collect()
    assert sorted((r.seq, r.reason) for r in rejects) == [(2, "unknown_field"), (3, "unreadable")]
    assert all("Turku" in r.value for r in rejects)
