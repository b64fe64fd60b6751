"""Shared fragments of the DuckDB SQL that states what the jobs return.

The queries run over views named ``client_log``, ``rule_log``, ``ad_log`` and
``partner_log``. They are written for clarity, not speed, and are used to test
the Spark jobs on small data. DuckDB's ``lower`` differs from Unicode default
lower-casing for 'İ' and a word-final capital sigma, so ``LC`` below rewrites
those two cases first.
"""

from __future__ import annotations


def lc(expr: str) -> str:
    """Unicode default lower-casing of a string expression, in DuckDB."""
    return (
        f"lower(regexp_replace(replace({expr}, 'İ', 'i' || chr(775)), "
        f"'(\\p{{L}})Σ(\\P{{L}}|$)', '\\1ς\\2', 'g'))"
    )


def in_list_sql(xs: str, value: str) -> str:
    """Membership of an already lower-cased value in an already lower-cased list."""
    return f"({xs} IS NULL OR coalesce(list_contains({xs}, {value}), false))"


def in_range_sql(xs: str, value: str) -> str:
    return f"({xs} IS NULL OR len({xs}) <> 2 OR coalesce({value} BETWEEN {xs}[1] AND {xs}[2], false))"


def lower_list_sql(xs: str) -> str:
    return f"list_transform({xs}, lambda x: {lc('x')})"


def rule_cols(value: str) -> str:
    """A rule record's constraint lists, lower-cased once: has_rule, l_sex, l_age, l_country, l_city."""
    r = f"{value}.rule"
    return (
        f"({value} IS NOT NULL AND {r} IS NOT NULL) AS has_rule, {lower_list_sql(r + '.sex_constraint')} AS l_sex, "
        f"{r}.age_constraint AS l_age, {lower_list_sql(r + '.country_constraint')} AS l_country, "
        f"{lower_list_sql(r + '.city_constraint')} AS l_city"
    )


def client_cols(details: str) -> str:
    """A client's attributes, lower-cased once: has_details, c_sex, c_age, c_country, c_city."""
    return (
        f"{details} IS NOT NULL AS has_details, {lc(details + '.sex')} AS c_sex, {details}.age AS c_age, "
        f"{lc(details + '.country')} AS c_country, {lc(details + '.city')} AS c_city"
    )


def check_sql(r: str, c: str, which: str) -> str:
    """One constraint check between rule alias ``r`` and client alias ``c`` (both with lowered columns)."""
    if which == "age":
        return f"(NOT {r}.has_rule OR {in_range_sql(r + '.l_age', c + '.c_age')})"
    return f"(NOT {r}.has_rule OR {in_list_sql(f'{r}.l_{which}', f'{c}.c_{which}')})"


def satisfied_sql(r: str, c: str) -> str:
    """The verdict between rule alias ``r`` and client alias ``c`` (both with lowered columns)."""
    return (
        f"(NOT {r}.has_rule OR ({c}.has_details"
        f" AND {in_list_sql(r + '.l_city', c + '.c_city')}"
        f" AND {in_list_sql(r + '.l_country', c + '.c_country')}"
        f" AND {in_list_sql(r + '.l_sex', c + '.c_sex')}"
        f" AND {in_range_sql(r + '.l_age', c + '.c_age')}))"
    )


def valid_cte(log: str) -> str:
    """Valid records of a log, one per seq."""
    return (
        f"v_{log} AS (SELECT DISTINCT ON (seq) key, ts, seq, value FROM {log}_log "
        f"WHERE key IS NOT NULL AND (value IS NULL OR (value.id IS NOT NULL AND value.id = key)))"
    )


def versions_cte(log: str) -> str:
    """Versions of a log with validity: vf, vt (null for the last); rules also carry lowered lists."""
    extra = f", {rule_cols('value')}" if log == "rule" else ""
    return (
        f"ver_{log} AS (SELECT key, seq, ts AS vf, lead(ts) OVER (PARTITION BY key ORDER BY ts, seq) AS vt, value"
        f"{extra} FROM v_{log})"
    )


def _lowered(log: str) -> str:
    if log == "rule":
        return f", {rule_cols('value')}"
    if log == "client":
        return f", {client_cols('value.client_details')}"
    return ""


def current_cte(log: str) -> str:
    """Latest valid record per key, deleted keys dropped; rules and clients carry lowered columns."""
    return (
        f"cur_{log} AS (SELECT key, ts, seq, value{_lowered(log)} FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY key ORDER BY ts DESC, seq DESC) AS rn FROM v_{log}) WHERE rn = 1 AND value IS NOT NULL)"
    )


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


MATCH_KEY_SQL = "to_json({'id': client_id || '_' || rule_id || '_' || ad_announcement_id})::VARCHAR"

# Pings matched to rule and ad versions in force at the ping's ts; columns as the match log.
TIMED_MATCHES = (
    with_ctes(
        valid_cte("client"),
        valid_cte("rule"),
        valid_cte("ad"),
        versions_cte("rule"),
        versions_cte("ad"),
        "pings AS (SELECT seq, ts, key AS client_id, value.client_details AS d, "
        f"{client_cols('value.client_details')} FROM v_client WHERE value IS NOT NULL)",
        "pairs AS (SELECT p.seq, p.ts, p.client_id, r.key AS rule_id, r.value.ad_announcement_id AS ad_id, "
        "r.seq AS rule_seq "
        "FROM pings p JOIN ver_rule r ON r.value IS NOT NULL AND r.vf <= p.ts AND (r.vt IS NULL OR p.ts < r.vt) "
        f"AND {satisfied_sql('r', 'p')})",
        "matches AS (SELECT x.rule_id, x.client_id, a.key AS ad_announcement_id, "
        "a.value.announcement_details.name AS announcement_name, a.value.announcement_details.text AS announcement_text, "
        "a.value.announcement_details.category AS announcement_category, "
        "a.value.announcement_details.ad_partner_id AS ad_partner_id, x.ts, x.seq, x.rule_seq "
        "FROM pairs x JOIN ver_ad a ON a.key = x.ad_id AND a.value IS NOT NULL AND a.vf <= x.ts "
        "AND (a.vt IS NULL OR x.ts < a.vt))",
    )
)


def flat_cols(log: str, prefix: str = "value") -> str:
    """The flattened payload columns of a log, as the clean tables name them."""
    v = prefix
    if log == "client":
        d = f"{v}.client_details"
        return (
            f"({v} IS NOT NULL AND {d} IS NOT NULL) AS has_details, {d}.name AS name, {d}.sex AS sex, "
            f"{d}.age AS age, {d}.country AS country, {d}.city AS city"
        )
    if log == "rule":
        r = f"{v}.rule"
        return (
            f"{v}.name AS name, {v}.ad_announcement_id AS ad_announcement_id, "
            f"({v} IS NOT NULL AND {r} IS NOT NULL) AS has_rule, {r}.sex_constraint AS sex_constraint, "
            f"{r}.age_constraint AS age_constraint, {r}.country_constraint AS country_constraint, "
            f"{r}.city_constraint AS city_constraint"
        )
    if log == "ad":
        d = f"{v}.announcement_details"
        return (
            f"({v} IS NOT NULL AND {d} IS NOT NULL) AS has_details, {d}.name AS announcement_name, "
            f"{d}.text AS announcement_text, {d}.category AS announcement_category, {d}.ad_partner_id AS ad_partner_id"
        )
    return f"{v}.name AS name, {v}.url AS url"


ID_COLUMN = {"client": "client_id", "rule": "rule_id", "ad": "ad_id", "partner": "partner_id"}

UTC_DAY = "CAST(timezone('UTC', {ts}) AS DATE)"

# Characters of the Unicode White_Space property, as a regular-expression class.
WHITE_SPACE_CLASS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def ingest_sql(log: str) -> str:
    return (
        with_ctes(valid_cte(log))
        + f"SELECT key, ts, seq, key AS {ID_COLUMN[log]}, value IS NULL AS deleted, {flat_cols(log)} FROM v_{log}"
    )


def table_sql(log: str) -> str:
    return with_ctes(valid_cte(log), current_cte(log)) + (
        f"SELECT key AS {ID_COLUMN[log]}, ts, seq, {flat_cols(log)} FROM cur_{log}"
    )


def versions_sql(log: str) -> str:
    return with_ctes(valid_cte(log), versions_cte(log)) + (
        f"SELECT key AS {ID_COLUMN[log]}, seq, vf AS valid_from, vt AS valid_to, value IS NULL AS deleted, "
        f"{flat_cols(log)} FROM ver_{log}"
    )


def rejects_cte() -> str:
    parts = []
    for log in ("client", "rule", "ad", "partner"):
        parts.append(
            f"SELECT DISTINCT ON (seq) '{log}' AS log, seq, key, ts, CASE WHEN key IS NULL THEN 'null_key' "
            f"WHEN value IS NOT NULL AND value.id IS NULL THEN 'null_id' "
            f"WHEN value IS NOT NULL AND value.id <> key THEN 'key_mismatch' END AS reason FROM {log}_log "
            f"WHERE key IS NULL OR (value IS NOT NULL AND (value.id IS NULL OR value.id <> key))"
        )
    return "rejects AS (" + " UNION ALL ".join(parts) + ")"


MATCH_OUT = (
    "rule_id, client_id, ad_announcement_id, announcement_name, announcement_text, announcement_category, ad_partner_id"
)

# Live clients, rules and ads matched as of now; columns as the current eligibility table.
SNAPSHOT_MATCHES = with_ctes(
    valid_cte("client"),
    valid_cte("rule"),
    valid_cte("ad"),
    current_cte("client"),
    current_cte("rule"),
    current_cte("ad"),
    "snap AS (SELECT r.key AS rule_id, c.key AS client_id, a.key AS ad_announcement_id, "
    "a.value.announcement_details.name AS announcement_name, a.value.announcement_details.text AS announcement_text, "
    "a.value.announcement_details.category AS announcement_category, "
    "a.value.announcement_details.ad_partner_id AS ad_partner_id "
    "FROM cur_client c JOIN cur_rule r ON "
    + satisfied_sql("r", "c")
    + " JOIN cur_ad a ON a.key = r.value.ad_announcement_id)",
)


def state_at_cte(log: str, instant: str) -> str:
    """Version of each key in force at ``instant``, deleted keys dropped."""
    return (
        f"at_{log} AS (SELECT key, ts, seq, value{_lowered(log)} FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY key ORDER BY ts DESC, seq DESC) AS rn FROM v_{log} WHERE ts <= {instant}) "
        f"WHERE rn = 1 AND value IS NOT NULL)"
    )


def timed_with(*ctes: str) -> str:
    """The timed-match CTEs followed by more CTEs."""
    return TIMED_MATCHES.rstrip("\n") + ",\n" + ",\n".join(ctes) + "\n"


def snapshot_with(*ctes: str) -> str:
    """The snapshot CTEs followed by more CTEs."""
    return SNAPSHOT_MATCHES.rstrip("\n") + ",\n" + ",\n".join(ctes) + "\n"


RULE_WRITES_CTE = "w AS (SELECT seq, ts, key AS id FROM v_rule WHERE value IS NOT NULL)"
