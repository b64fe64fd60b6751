"""Build small changelogs for tests. Every record here is made up for the tests."""

from __future__ import annotations

import datetime as dt

from adlens.schemas import log_schema

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def client(cid, sex=None, age=None, country=None, city=None, name="n", details=True):
    return {"id": cid, "client_details": {"name": name, "sex": sex, "age": age, "country": country, "city": city} if details else None}


def rule(rid, ad, sexes=None, ages=None, countries=None, cities=None, name="r", has_rule=True):
    body = {"sex_constraint": sexes, "age_constraint": ages, "country_constraint": countries, "city_constraint": cities}
    return {"id": rid, "name": name, "ad_announcement_id": ad, "rule": body if has_rule else None}


def ad(aid, name="ad", text="some text", category="science", partner=None, details=True):
    d = {"name": name, "text": text, "category": category, "ad_partner_id": partner}
    return {"id": aid, "announcement_details": d if details else None}


def partner(pid, name="p", url=None):
    return {"id": pid, "name": name, "url": url}


def write_logs(spark, folder: str, **logs) -> str:
    """Write logs given as lists of ``(key, ts, seq, value)`` to ``<folder>/<log>_log.parquet``."""
    for log in ("client", "rule", "ad", "partner"):
        rows = logs.get(log, [])
        df = spark.createDataFrame(rows, log_schema(log))
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{log}_log.parquet")
    return folder
