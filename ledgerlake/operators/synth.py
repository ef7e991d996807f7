"""Dirty test feeds derived from clean shared tables by fixed key arithmetic.

Defects are injected deterministically from the key ``k`` and the day offset
``d`` (0 or 1): NULL keys, padded and missing names, malformed emails,
orphan owners, case variants of types, negative, zero and unparsable money,
colliding ids, unparsable times and rows sent twice. Every row is emitted
for both days through ``explode`` (transactions only on some days), so the
output grows linearly with the inputs and needs no join.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Column expressions of the mapping, in Spark SQL, over k, d and the source columns.
CUSTOMER_COLUMNS = {
    "customer_id": "CASE WHEN (k + d) % 50 <> 0 THEN concat('C', k) END",
    "first_name": "CASE WHEN k % 31 <> 0 THEN concat(' Given', k, ' ') END",
    "last_name": "CASE WHEN k % 37 <> 0 THEN concat(c_name, ' ') END",
    "email": "CASE WHEN (k + d) % 10 = 0 THEN NULL WHEN k % 23 = 0 THEN 'no-at-sign' "
    "ELSE concat(' U', k, '@', c_mktsegment, '.Example ') END",
    "phone": "lpad(CAST(k AS STRING), 10, '0')",
    "city": "CASE WHEN (k + d) % 4 <> 0 THEN concat('City', (k + d) % 4) END",
    "country": "concat('NATION_', c_nationkey)",
    "updated_at": "concat('2024-02-0', d + 1, ' ', 10 + k % 14, ':', 10 + k % 50, ':00')",
}

ACCOUNT_COLUMNS = {
    "account_id": "CASE WHEN (k + d) % 50 <> 0 THEN concat('A', k) END",
    "customer_id": "concat(CASE WHEN o_custkey % 20 = 7 THEN 'X' ELSE 'C' END, o_custkey)",
    "account_type": "CASE o_orderstatus WHEN 'O' THEN 'SAVINGS' WHEN 'F' THEN 'CURRENT' "
    "ELSE 'savings' END",
    "balance": "CASE WHEN k % 211 = 0 THEN NULL WHEN k % 223 = 0 THEN '-0.50' "
    "ELSE CAST(CAST(o_totalprice AS DECIMAL(18,2)) - 45000 - 1000 * d AS STRING) END",
    "created_at": "CAST(CAST(o_orderdate AS DATE) AS STRING)",
}

TRANSACTION_COLUMNS = {
    "transaction_id": "CASE WHEN k % 199 = 0 THEN NULL WHEN k % 100 = 99 THEN concat('T', k - 2) "
    "ELSE concat('T', k) END",
    "account_id": "concat('A', user_id)",
    "customer_id": "CASE WHEN k % 251 = 0 THEN NULL WHEN k % 97 = 0 THEN concat('X', user_id) "
    "ELSE concat('C', user_id) END",
    "amount": "CASE WHEN k % 307 = 0 THEN 'n/a' WHEN k % 311 = 0 THEN '0.00' "
    "ELSE concat(CASE WHEN k % 41 = 0 THEN '-' ELSE '' END, CAST(value AS DECIMAL(18,2))) END",
    "transaction_type": "CASE event_type WHEN 'purchase' THEN 'debit' WHEN 'click' THEN 'DEBIT' "
    "WHEN 'error' THEN NULL ELSE 'credit' END",
    "merchant": "CASE WHEN k % 5 <> 0 THEN concat('Shop', k % 5) END",
    "transaction_date": "CASE WHEN k % 313 = 0 THEN 'unknown' ELSE concat(CAST(ts AS DATE), ' ', "
    "hour(ts), ':', minute(ts), ':00') END",
}


def _emit(
    rows: DataFrame,
    key: Column,
    columns: dict[str, str],
    entity: str,
    first_day: date,
    on_day: str = "true",
) -> DataFrame:
    days = rows.withColumn("k", key).withColumn("d", F.explode(F.array(F.lit(0), F.lit(1))))
    days = days.filter(F.expr(on_day))
    # Rows with k % 20 = 3 are sent twice.
    copies = days.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.when(F.col("k") % 20 == 3, 2).otherwise(1)))
    )
    process_date = F.date_add(F.lit(first_day), F.col("d").cast("int"))
    return copies.select(
        *[F.expr(e).cast("string").alias(c) for c, e in columns.items()],
        process_date.alias("process_date"),
        F.concat(F.lit(f"{entity}_"), process_date.cast("string"), F.lit(".csv")).alias(
            "file_name"
        ),
    )


def derive_feeds(
    customer: DataFrame, orders: DataFrame, events: DataFrame, first_day: date
) -> dict[str, DataFrame]:
    """The three feeds for days ``first_day`` and the day after."""
    return {
        "customers": _emit(customer, F.col("c_custkey"), CUSTOMER_COLUMNS, "customers", first_day),
        "accounts": _emit(orders, F.col("o_orderkey"), ACCOUNT_COLUMNS, "accounts", first_day),
        "transactions": _emit(
            events,
            F.col("event_id"),
            TRANSACTION_COLUMNS,
            "transactions",
            first_day,
            on_day="k % 2 = d OR k % 25 = 0",
        ),
    }


# --- Feeds of any size from a seed -------------------------------------------------

# Defect rates of the synthesized feeds (fractions of rows).
NULL_KEY_RATE = 0.02
NULL_EMAIL_RATE = 0.10
ORPHAN_OWNER_RATE = 0.05
COLLIDING_ID_RATE = 0.01
CUSTOMER_REPEAT_RATE = 0.05
TRANSACTION_REPEAT_RATE = 0.02


def _draw(seed: int, day: date, column: str) -> Column:
    """A uniform number in [0, 1) per row ``id``, fixed by seed, day and column."""
    h = F.xxhash64(F.lit(seed), F.lit(day.isoformat()), F.lit(column), F.col("id"))
    return F.pmod(h, F.lit(2**53)) / F.lit(float(2**53))


def _pick(u: Column, values: list) -> Column:
    """One of ``values`` (NULL allowed), equally likely, from a uniform draw."""
    idx = F.floor(u * len(values)).cast("int") + 1
    return F.element_at(F.array(*[F.lit(v).cast("string") for v in values]), idx)


def _repeat(rows: DataFrame, u: Column, rate: float) -> DataFrame:
    """Send a ``rate`` share of rows twice (exact repeats within the file)."""
    copies = F.when(u < rate, 2).otherwise(1)
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), copies))).drop("_copy")


def _hot(u: Column, n: int) -> Column:
    """A number from 1 to ``n`` where small ones are far more frequent: hot accounts and owners."""
    return (1 + F.floor(F.pow(u, 4) * n)).cast("bigint")


def synthesize_feeds(spark, rows: int, day: date, seed: int = 1) -> dict[str, DataFrame]:
    """Dirty customer, account and transaction feeds for one batch day.

    Made to exercise what the pipeline has to survive: keys that hold a large
    share of all rows, several versions of a customer or account in one file,
    transactions posted days late, padded names, malformed emails, money that
    does not parse, missing keys, unknown owners, reused ids and exact repeats.
    ``rows`` customers and accounts and ten times as many transactions; every
    value is a hash of (seed, day, column, row id), so the output does not
    depend on the number of partitions and grows linearly with ``rows``.
    """
    n = max(int(rows), 1)

    def u(column: str) -> Column:
        return _draw(seed, day, column)

    def rarely(column: str, rate: float, odd: Column, usual: Column) -> Column:
        return F.when(u(column) < rate, odd).otherwise(usual)

    nothing, number = F.lit(None).cast("string"), F.col("id").cast("string")
    # One id in eight belongs to the id before it: a second version on the same day.
    entity = F.when(F.col("id") % 8 == 0, F.greatest(F.col("id") - 1, F.lit(1))).otherwise(F.col("id"))
    minute = F.floor(u("minute") * 1440).cast("int")
    name = F.initcap(F.translate(F.conv(number, 10, 16), "0123456789", "ghijklmnop"))
    mailbox = F.concat(F.lower(name), F.lit("@post"), F.pmod("id", F.lit(9)).cast("string"), F.lit(".example"))
    customers = spark.range(1, n + 1).select(
        rarely("no customer", NULL_KEY_RATE, nothing, F.concat(F.lit("C"), entity)).alias("customer_id"),
        rarely("padding", 0.2, F.concat(F.lit("  "), name, F.lit(" ")), name).alias("first_name"),
        F.reverse(name).alias("last_name"),
        F.when(u("mail") < NULL_EMAIL_RATE, nothing)
        .when(u("mail") < NULL_EMAIL_RATE + 0.03, F.replace(mailbox, F.lit("@"), F.lit(" at ")))
        .otherwise(rarely("shouting", 0.1, F.upper(mailbox), mailbox)).alias("email"),
        F.format_string("9%09d", entity).alias("phone"),
        rarely("no city", 0.25, nothing, F.concat(F.lit("District "), _hot(u("city"), 40))).alias("city"),
        F.lit("NO").alias("country"),
        F.date_format(F.make_timestamp_ntz(
            F.lit(day.year), F.lit(day.month), F.lit(day.day), F.floor(minute / 60), minute % 60, F.lit(0)
        ), "yyyy-MM-dd HH:mm:ss").alias("updated_at"),
        F.col("id"),
    )
    money = F.round(F.exp(u("money") * 11) - 300, 2).cast("decimal(18,2)").cast("string")
    accounts = spark.range(1, n + 1).select(
        rarely("no account", NULL_KEY_RATE, nothing, F.concat(F.lit("A"), entity)).alias("account_id"),
        F.concat(F.lit("C"), rarely("stranger", ORPHAN_OWNER_RATE, n + entity, _hot(u("owner"), n))).alias("customer_id"),
        _pick(u("kind"), ["CURRENT", "savings", "SAVINGS"]).alias("account_type"),
        rarely("no number", 0.01, F.lit("N/A"), money).alias("balance"),
        F.date_sub(F.lit(day), F.floor(u("age") * 3000).cast("int")).cast("string").alias("created_at"),
        F.col("id"),
    )
    account = _hot(u("account"), n)
    posted = F.date_sub(F.lit(day), rarely("late", 0.04, 1 + F.floor(u("days") * 3), F.lit(0)).cast("int"))
    transactions = spark.range(1, 10 * n + 1).select(
        F.concat(F.lit("T"), rarely("reused", COLLIDING_ID_RATE, F.pmod("id", F.lit(50)), F.col("id"))).alias("transaction_id"),
        F.concat(F.lit("A"), account).alias("account_id"),
        F.concat(F.lit("C"), account).alias("customer_id"),
        rarely("no amount", 0.01, F.lit("n/a"), money).alias("amount"),
        _pick(u("direction"), ["credit", "DEBIT", "debit", None]).alias("transaction_type"),
        rarely("no shop", 0.2, nothing, F.concat(F.lit("Shop "), _hot(u("shop"), 500))).alias("merchant"),
        F.concat_ws(" ", posted, F.concat_ws(":", F.floor(minute / 60), minute % 60, F.lit("00"))).alias("transaction_date"),
        F.col("id"),
    )
    out = {}
    for name, df, rate in (
        ("customers", customers, CUSTOMER_REPEAT_RATE),
        ("accounts", accounts, CUSTOMER_REPEAT_RATE),
        ("transactions", transactions, TRANSACTION_REPEAT_RATE),
    ):
        repeated = _repeat(df, _draw(seed, day, f"{name}_repeat"), rate).drop("id")
        out[name] = repeated.withColumn("process_date", F.lit(day)).withColumn(
            "file_name", F.lit(f"{name}_{day.isoformat()}.csv")
        )
    return out
