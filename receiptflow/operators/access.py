"""Who may do what: actors behind requests, the role gate, input validation and defaults, which
receipts each user may finance, and the ids and intake rules applied to requests."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, functions as F

from receiptflow.constants import (ANTIBIOTIC_RESULTS, COMMAND_ROLES, DEFAULT_FEE_PCT, DEFAULT_LTV,
                                   DEFAULT_TENOR_DAYS, DISPUTE_TYPES, ID_PREFIXES, PAYMENT_METHODS, PAYMENT_TERMS,
                                   PRODUCT_TYPES, QUALITY_GRADES, TANK_MODELS)
from receiptflow.functions.ids import business_id
from receiptflow.functions.intake import expiry_after, screening_status
from receiptflow.functions.text import strip_ws
from receiptflow.operators.dedupe import first_per_key, join_reduced
from receiptflow.schemas import LITRES, MONEY, RATE


def requests_of(requests: DataFrame, command: str | None, *cols: str) -> DataFrame:
    """One row per request_id (redelivered copies are identical), optionally of one command, with
    the chosen columns."""
    df = requests if command is None else requests.where(F.col("command") == command)
    keep = ["request_id", "seq", "ts", "username", "command", *[c for c in cols if c not in
                                                               ("request_id", "seq", "ts", "username", "command")]]
    return df.select(*keep).distinct()


def actors(accounts: DataFrame) -> DataFrame:
    """The account behind each stripped username: its lowest-seq row's role and entity (a
    custodian account's entity is its custodian id)."""
    acc = accounts.select(strip_ws("username").alias("actor_username"), "role", "entity_id", "seq")
    return first_per_key(acc, "actor_username").select(
        "actor_username", F.col("role").alias("role"), F.col("entity_id").alias("actor_entity_id"),
        F.lit(True).alias("actor_found"))


def with_actor(reqs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Requests with the stripped username and the actor's role and entity (nulls when unknown)."""
    r = reqs.withColumn("username", strip_ws("username"))
    return join_reduced(r, "username", actors(accounts), "actor_username") \
        .withColumn("actor_found", F.coalesce(F.col("actor_found"), F.lit(False)))


def role_allowed(command: Column, role: Column) -> Column:
    """The role gate: any known account for open commands, listed roles for the others; unknown
    users, null roles and unknown commands are refused."""
    expr = F.when(role.isNull(), F.lit(False))
    for cmd, roles in COMMAND_ROLES.items():
        expr = expr.when(command == cmd, F.lit(True) if roles is None else role.isin(*roles))
    return expr.otherwise(F.lit(False))


def resolve_actors(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each request's user resolved to a role and acting entity."""
    r = with_actor(requests_of(requests, None), accounts)
    return r.select("request_id", "username", "role", "actor_entity_id")


def authorize_requests(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """May this user issue this command (ownership of the target is checked by the workflows)."""
    r = with_actor(requests_of(requests, None), accounts)
    return r.select("request_id", "command", "role", role_allowed(F.col("command"), F.col("role")).alias("allowed"))


# Form defaults applied to null inputs, by command and field: (value, Spark type).
DEFAULTS: dict[str, dict[str, tuple[object, object]]] = {
    "assign_tank": {"model": ("rental", "string"), "duration": (7, "bigint")},
    "intake": {"product_type": ("raw_milk", "string"), "quantity_liters": (Decimal("50"), LITRES),
               "fat_pct": (4.0, "double"), "antibiotic_test": ("pass", "string"), "temp_avg_c": (4.0, "double"),
               "temp_breach_count": (0, "bigint"), "quality_grade": ("A", "string")},
    "advance": {"ltv": (Decimal(DEFAULT_LTV), RATE), "fee_pct": (Decimal(DEFAULT_FEE_PCT), RATE),
                "tenor_days": (DEFAULT_TENOR_DAYS, "bigint")},
    "sell": {"price_xof": (Decimal("50000"), MONEY), "payment_terms": ("mobile_money_instant", "string")},
    "settle": {"method": ("orange_money", "string")},
    "dispute": {"dispute_type": ("quality", "string")},
}


def default_value(command: str, field: str) -> Column | None:
    entry = DEFAULTS.get(command, {}).get(field)
    if entry is None:
        return None
    value, dtype = entry
    return F.lit(value).cast(dtype)


def with_defaults(df: DataFrame, command: str) -> DataFrame:
    """Null inputs replaced by the form's defaults for `command`."""
    for field in DEFAULTS.get(command, {}):
        df = df.withColumn(field, F.coalesce(F.col(field), default_value(command, field)))
    return df


def defaulted(command: str, field: str) -> Column:
    """The input `field` of a `command` request with the form's default for null."""
    default = default_value(command, field)
    return F.col(field) if default is None else F.coalesce(F.col(field), default)


def field_errors(command: str) -> list[tuple[str, Column]]:
    """(field, failing condition) for each checked input of `command`, read after defaults."""
    def v(field: str) -> Column:
        return defaulted(command, field)
    rules = {
        "assign_tank": [("duration", v("duration") < 1), ("model", ~v("model").isin(*TANK_MODELS))],
        "intake": [("antibiotic_test", ~v("antibiotic_test").isin(*ANTIBIOTIC_RESULTS)),
                   ("fat_pct", v("fat_pct") < 0),
                   ("product_type", ~v("product_type").isin(*PRODUCT_TYPES)),
                   ("quality_grade", ~v("quality_grade").isin(*QUALITY_GRADES)),
                   ("quantity_liters", v("quantity_liters") < 1),
                   ("temp_breach_count", v("temp_breach_count") < 0)],
        "advance": [("advance_xof", v("advance_xof") < 0),
                    ("fee_pct", (v("fee_pct") < Decimal("0")) | (v("fee_pct") > Decimal("0.15"))),
                    ("ltv", (v("ltv") < Decimal("0.10")) | (v("ltv") > Decimal("0.90"))),
                    ("tenor_days", v("tenor_days") < 1)],
        "sell": [("payment_terms", ~v("payment_terms").isin(*PAYMENT_TERMS)),
                 ("price_xof", v("price_xof") < 0)],
        "settle": [("method", ~v("method").isin(*PAYMENT_METHODS))],
        "dispute": [("dispute_type", ~v("dispute_type").isin(*DISPUTE_TYPES))],
    }
    return rules.get(command, [])


def invalid_input(command: str) -> Column:
    """True when any checked input of `command` fails (after defaults)."""
    cond = F.lit(False)
    for _, bad in field_errors(command):
        cond = cond | F.coalesce(bad, F.lit(False))
    return cond


VALIDATED_FIELDS = sorted({f for cmd in DEFAULTS for f in DEFAULTS[cmd]} | {"advance_xof"})


def validate_requests(requests: DataFrame) -> DataFrame:
    """Defaults, ranges and enumerations applied to every request; errors lists the failing
    fields, sorted (empty when valid or for commands without inputs)."""
    r = requests_of(requests, None, *VALIDATED_FIELDS)
    errors = F.array().cast("array<string>")
    for command in DEFAULTS:
        names = [F.when(F.coalesce(bad, F.lit(False)), F.lit(name)) for name, bad in field_errors(command)]
        errors = F.when(F.col("command") == command, F.array_sort(F.array_compact(F.array(*names)))).otherwise(errors)
    return r.select("request_id", "command", errors.alias("errors"))


def assign_ids(requests: DataFrame) -> DataFrame:
    """Deterministic ids for the records that creating commands make (settle makes two)."""
    pairs = []
    for command, prefixes in ID_PREFIXES.items():
        pairs += [F.lit(command), F.array(*[F.lit(p) for p in prefixes])]
    r = requests_of(requests, None).where(F.col("command").isin(*ID_PREFIXES))
    exploded = r.select("request_id", "ts", F.explode(F.element_at(F.create_map(*pairs), F.col("command")))
                        .alias("prefix"))
    return exploded.select("request_id", "prefix", business_id(F.col("prefix"), F.col("request_id"), F.col("ts"))
                           .alias("id"))


def intake_expiry(requests: DataFrame) -> DataFrame:
    """Shelf-life expiry of each intake; a null product means raw milk, other text no expiry."""
    r = requests_of(requests, "intake", "product_type")
    product = F.coalesce(F.col("product_type"), F.lit("raw_milk"))
    return r.select("request_id", product.alias("product_type"), expiry_after(F.col("ts"), product).alias("expiry_ts"))


def screen_intakes(requests: DataFrame) -> DataFrame:
    """Quarantine screening: only a failed antibiotic test quarantines."""
    r = requests_of(requests, "intake", "antibiotic_test")
    return r.select("request_id", "antibiotic_test", screening_status(F.col("antibiotic_test")).alias("status"))


def _own_receipts(users: DataFrame, receipts: DataFrame) -> DataFrame:
    owners = users.where(F.col("role") == "owner").select("actor_username", "actor_entity_id")
    return receipts.join(owners, receipts["owner_entity_id"] == owners["actor_entity_id"]) \
        .select(F.col("actor_username").alias("username"), "receipt_id")


def receipt_access(accounts: DataFrame, receipts: DataFrame) -> DataFrame:
    """Which receipts each user may finance, in a size that follows the ledger: a row per receipt
    that an owner holds (scope 'own'), and a single row without a receipt id for every platform
    user, who may finance them all (scope 'all')."""
    from receiptflow.operators.registry import current_receipts
    a = actors(accounts)
    own = _own_receipts(a, current_receipts(receipts.select("receipt_id", "owner_entity_id", "seq")))
    every = a.where(F.col("role") == "platform").select(
        F.col("actor_username").alias("username"), F.lit("all").alias("scope"), F.lit(None).cast("string").alias("receipt_id"))
    return own.select("username", F.lit("own").alias("scope"), "receipt_id").unionByName(every)


BLOCK_RECEIPTS = 64
TASK_RECEIPTS = 8192


def _every_receipt(users: DataFrame, receipts: DataFrame, n_receipts: int) -> DataFrame:
    """Every user with every receipt, written block by block: a user with all receipts of a small
    block, then the next user with the same block.

    Both columns then repeat within a short distance and each task names few receipts, so columnar
    files keep their dictionaries and compress the pairs well, however many users there are."""
    blocks = receipts.select("receipt_id", F.pmod(F.xxhash64("receipt_id"), F.lit(n_receipts // BLOCK_RECEIPTS + 1))
                             .alias("block")) \
        .repartition(n_receipts // TASK_RECEIPTS + 1, "block") \
        .groupBy("block").agg(F.collect_list(F.struct("receipt_id")).alias("receipts"))
    return blocks.crossJoin(users).select("username", F.inline("receipts"))


def visible_receipts(accounts: DataFrame, receipts: DataFrame) -> DataFrame:
    """Which receipts each user may finance: owners their own receipts, platform users every
    receipt.

    The platform part is, by definition, every platform user paired with every receipt; it is the
    one product in the library and its size is that of its result. `receipt_access` states the
    same without it."""
    from receiptflow.operators.registry import current_receipts
    a = actors(accounts)
    rec = current_receipts(receipts.select("receipt_id", "owner_entity_id", "seq"))
    platform = a.where(F.col("role") == "platform").select(F.col("actor_username").alias("username"))
    return _own_receipts(a, rec).unionByName(_every_receipt(platform, rec, receipts.count()))


# Reference SQL (DuckDB) for the access jobs.
_WS = r"[\t\n\x{0B}\x{0C}\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
STRIP_SQL_TEMPLATE = "regexp_replace({c}, '^" + _WS.replace("{", "{{").replace("}", "}}") + "+|" + \
    _WS.replace("{", "{{").replace("}", "}}") + "+$', '', 'g')"
ACTORS_SQL_FRAGMENT = f"""
SELECT u AS actor_username, role, entity_id AS actor_entity_id FROM (
  SELECT {STRIP_SQL_TEMPLATE.format(c='username')} AS u, role, entity_id,
         row_number() OVER (PARTITION BY {STRIP_SQL_TEMPLATE.format(c='username')} ORDER BY seq) AS rn FROM accounts) WHERE rn = 1
"""
_REQS = f"SELECT DISTINCT *, {STRIP_SQL_TEMPLATE.format(c='username')} AS su FROM requests"

RESOLVE_ACTORS_SQL = f"""
SELECT r.request_id, r.su AS username, a.role, a.actor_entity_id
FROM ({_REQS}) r LEFT JOIN ({ACTORS_SQL_FRAGMENT}) a ON a.actor_username = r.su
"""

AUTHORIZE_REQUESTS_SQL = f"""
SELECT r.request_id, r.command, a.role,
       CASE WHEN a.role IS NULL THEN false
            WHEN r.command IN ('scan', 'sell', 'settle', 'order_release', 'dispute') THEN true
            WHEN r.command = 'assign_tank' THEN a.role IN ('owner', 'platform', 'admin')
            WHEN r.command = 'intake' THEN a.role IN ('custodian', 'platform')
            WHEN r.command = 'issue' THEN a.role IN ('platform', 'government')
            WHEN r.command = 'advance' THEN a.role IN ('platform', 'owner')
            WHEN r.command = 'confirm_release' THEN a.role IN ('custodian', 'platform')
            WHEN r.command = 'resolve' THEN a.role IN ('platform', 'government')
            ELSE false END AS allowed
FROM ({_REQS}) r LEFT JOIN ({ACTORS_SQL_FRAGMENT}) a ON a.actor_username = r.su
"""

VALIDATE_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM requests),
e AS (SELECT request_id, command, CASE command
  WHEN 'assign_tank' THEN [CASE WHEN coalesce(duration, 7) < 1 THEN 'duration' END,
                           CASE WHEN coalesce(model, 'rental') NOT IN ('rental', 'rent_to_own', 'pay_per_liter') THEN 'model' END]
  WHEN 'intake' THEN [CASE WHEN coalesce(antibiotic_test, 'pass') NOT IN ('pass', 'fail', 'not_tested') THEN 'antibiotic_test' END,
                      CASE WHEN coalesce(fat_pct, 4) < 0 THEN 'fat_pct' END,
                      CASE WHEN coalesce(product_type, 'raw_milk') NOT IN ('raw_milk', 'yogurt', 'butter', 'ghee', 'cheese') THEN 'product_type' END,
                      CASE WHEN coalesce(quality_grade, 'A') NOT IN ('A', 'B', 'C') THEN 'quality_grade' END,
                      CASE WHEN coalesce(quantity_liters, 50) < 1 THEN 'quantity_liters' END,
                      CASE WHEN coalesce(temp_breach_count, 0) < 0 THEN 'temp_breach_count' END]
  WHEN 'advance' THEN [CASE WHEN advance_xof < 0 THEN 'advance_xof' END,
                       CASE WHEN coalesce(fee_pct, 0.05) < 0 OR coalesce(fee_pct, 0.05) > 0.15 THEN 'fee_pct' END,
                       CASE WHEN coalesce(ltv, 0.70) < 0.10 OR coalesce(ltv, 0.70) > 0.90 THEN 'ltv' END,
                       CASE WHEN coalesce(tenor_days, 7) < 1 THEN 'tenor_days' END]
  WHEN 'sell' THEN [CASE WHEN coalesce(payment_terms, 'mobile_money_instant') NOT IN ('mobile_money_instant', 'mobile_money_T+1', 'cash_on_delivery') THEN 'payment_terms' END,
                    CASE WHEN coalesce(price_xof, 50000) < 0 THEN 'price_xof' END]
  WHEN 'settle' THEN [CASE WHEN coalesce(method, 'orange_money') NOT IN ('orange_money', 'moov_money', 'wave', 'bank_transfer') THEN 'method' END]
  WHEN 'dispute' THEN [CASE WHEN coalesce(dispute_type, 'quality') NOT IN ('quality', 'spoilage', 'payment_delay', 'grading', 'custody') THEN 'dispute_type' END]
  ELSE [] END AS errs FROM r)
SELECT request_id, command, list_sort(list_filter(errs, lambda x: x IS NOT NULL)) AS errors FROM e
"""

ASSIGN_IDS_SQL = """
WITH r AS (SELECT DISTINCT request_id, ts, command FROM requests),
p AS (SELECT request_id, ts, unnest(CASE command WHEN 'intake' THEN ['LOT'] WHEN 'issue' THEN ['DWR']
        WHEN 'advance' THEN ['ADV'] WHEN 'sell' THEN ['SC'] WHEN 'settle' THEN ['PAY', 'MM']
        WHEN 'order_release' THEN ['RO'] WHEN 'dispute' THEN ['DSP'] ELSE [] END) AS prefix FROM r)
SELECT request_id, prefix,
       prefix || '-' || strftime(ts AT TIME ZONE 'UTC', '%Y%m%d') || '-' || upper(substr(sha256(prefix || '|' || request_id), 1, 32)) AS id
FROM p
"""

INTAKE_EXPIRY_SQL = """
SELECT request_id, coalesce(product_type, 'raw_milk') AS product_type,
       ts + to_hours(CASE coalesce(product_type, 'raw_milk') WHEN 'raw_milk' THEN 48 WHEN 'yogurt' THEN 240
                          WHEN 'butter' THEN 720 WHEN 'cheese' THEN 1440 WHEN 'ghee' THEN 2160 END) AS expiry_ts
FROM (SELECT DISTINCT request_id, ts, product_type FROM requests WHERE command = 'intake')
"""

SCREEN_INTAKES_SQL = """
SELECT request_id, antibiotic_test, CASE WHEN antibiotic_test = 'fail' THEN 'quarantined' ELSE 'active' END AS status
FROM (SELECT DISTINCT request_id, antibiotic_test FROM requests WHERE command = 'intake')
"""

VISIBLE_RECEIPTS_SQL = f"""
WITH a AS ({ACTORS_SQL_FRAGMENT}),
r AS (SELECT receipt_id, owner_entity_id FROM (SELECT *, row_number() OVER (PARTITION BY receipt_id ORDER BY seq) rn
                                               FROM dwr_receipts) WHERE rn = 1)
SELECT DISTINCT a.actor_username AS username, r.receipt_id FROM a JOIN r ON a.role = 'owner' AND r.owner_entity_id = a.actor_entity_id
UNION SELECT a.actor_username, r.receipt_id FROM a, r WHERE a.role = 'platform'
"""

RECEIPT_ACCESS_SQL = f"""
WITH a AS ({ACTORS_SQL_FRAGMENT}),
r AS (SELECT receipt_id, owner_entity_id FROM (SELECT *, row_number() OVER (PARTITION BY receipt_id ORDER BY seq) rn
                                               FROM dwr_receipts) WHERE rn = 1)
SELECT a.actor_username AS username, 'own' AS scope, r.receipt_id
FROM a JOIN r ON a.role = 'owner' AND r.owner_entity_id = a.actor_entity_id
UNION ALL SELECT actor_username, 'all', NULL FROM a WHERE role = 'platform'
"""

ENTITY_DIRECTORY_SQL = """
SELECT entity_id, entity_type, name, contact_name, phone, region, legal_status, mobile_money_id, seq
FROM (SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY seq) rn FROM entities) WHERE rn = 1
"""
