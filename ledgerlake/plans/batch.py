"""Batch jobs that move landed data through the layers and keep them consistent.

Layout under one table root::

    staging/{entity}   Parquet by process_date; one row per key and day
    bronze/{entity}    Parquet by process_date; full history, append-only
    silver/{entity}    Parquet; one current row per key, rebuilt or merged
    gold/{report}      Parquet; the four reports, rebuilt
    bronze/{entity}_loads   Parquet; one row per day and load, written when a load has ended
    silver/{entity}_loads   Parquet; the loads that the current table holds

Guarantees, given one writer at a time:

* staging a day replaces only that day, and an empty day is refused;
* every load into history has an id, which its rows carry and which is logged
  after them. Readers keep the rows of logged loads, so a load that stopped
  half-way never counts, and the next run simply loads again;
* a logged day or file is never loaded again, so reruns leave history
  unchanged; a reload of one day replaces exactly that day's partition;
* current tables and reports follow from history: a current table whose last
  update did not end is built again, and any order of runs over the same days
  gives the same tables.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timezone
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.entities import ACCOUNTS, CUSTOMERS, ENTITIES, TRANSACTIONS, Entity
from ledgerlake.operators import reports
from ledgerlake.operators.clean import (
    SILVER_BUILDERS,
    clean_accounts,
    clean_customers,
    clean_transactions,
    current_rows,
    stage,
    stamp_load_time,
    valid_transactions,
)
from ledgerlake.operators.dedup import keep_first
from ledgerlake.operators.joins import hot_keys_from_counts, join_splitting_hot_keys, shuffle_partitions
from ledgerlake.operators.synth import synthesize_feeds
from ledgerlake.plans.current import ACCOUNT_ORDER_SQL, CUSTOMER_ORDER_SQL, TRANSACTION_ORDER_SQL
from ledgerlake.plans.expectations import Expectation, enforce
from ledgerlake.sources.feeds import read_feed, read_loaded_batches
from ledgerlake.sources.landing import landed_days, read_landing, read_landing_by_header, write_landing
from ledgerlake.sources.tables import (
    PARTITION,
    EmptyBatch,
    append_partitions,
    append_table,
    checkpoint,
    overwrite_table,
    replace_days,
    read_table,
    stored,
    try_read_table,
    write_partitions,
)
from ledgerlake.sources.workspace import new_workspace

STAGED = "staging"
BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"


# Column order of the current tables (a day-partitioned table reads back with
# process_date last).
CURRENT_COLUMNS = {
    CUSTOMERS.name: [
        "customer_id", "first_name", "last_name", "email", "phone", "city", "country",
        "updated_at", "process_date", "ingestion_timestamp", "full_name", "email_domain",
    ],
    ACCOUNTS.name: [
        "account_id", "customer_id", "account_type", "balance", "created_at", "process_date",
        "ingestion_timestamp", "account_status",
    ],
    TRANSACTIONS.name: [
        "transaction_id", "account_id", "customer_id", "amount", "transaction_type", "merchant",
        "transaction_date", "process_date", "ingestion_timestamp", "timestamp", "year", "month",
        "day",
    ],
}


def layer_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def history_columns(entity: Entity) -> list[str]:
    return [*entity.columns, "process_date", "ingestion_timestamp"]


def now_utc() -> datetime:
    return datetime.now(timezone.utc)


# --- Staging ------------------------------------------------------------------


def write_staged(
    rows: DataFrame, entity: Entity, days: Iterable[date], path: str, may_be_empty: Iterable[date] = ()
) -> None:
    """Stage landed ``rows`` of ``days`` and replace those days in the staging table.

    A requested day without rows is refused before anything is written, since it
    usually means a broken delivery; the days in ``may_be_empty`` become empty.
    Every landed day keeps a row, so a scan of the days alone finds the empty ones.
    """
    days = set(days)
    present = {r[0] for r in rows.select(PARTITION).distinct().collect()}
    refused = days - present - set(may_be_empty)
    if refused:
        raise EmptyBatch(f"no {entity.name} rows for {', '.join(map(str, sorted(refused)))}; refusing to stage")
    replace_days(stage(rows, entity), path, days, present, rebalance=False)


def stage_landing(
    spark: SparkSession,
    landing_root: str,
    entity: Entity,
    days: Iterable[date],
    path: str,
    may_be_empty: Iterable[date] = (),
) -> None:
    """Stage the landing files of ``days`` (a missing file fails the run)."""
    days = sorted(set(days))
    write_staged(read_landing(spark, landing_root, entity, days), entity, days, path, may_be_empty)


def read_staged(spark: SparkSession, path: str, entity: Entity) -> DataFrame:
    return read_table(spark, path, entity.staged_schema).select(*entity.columns, "process_date")


# --- History --------------------------------------------------------------------

LOAD_ID = "load_id"
LOG_SCHEMA = (
    StructType()
    .add("file_name", "string")
    .add("entity", "string")
    .add(PARTITION, "date")
    .add("loaded_at", "timestamp_ntz")
    .add(LOAD_ID, "string")
)


def load_log_path(history_path: str) -> str:
    """Where a history table's load log is kept unless a job names another place."""
    return f"{history_path.rstrip('/')}_loads"


def read_load_log(spark: SparkSession, path: str) -> DataFrame:
    """Ended loads, one row per file or day. Rows written before loads had ids have none."""
    log = try_read_table(spark, path, LOG_SCHEMA)
    return spark.createDataFrame([], LOG_SCHEMA) if log is None else log


def _log_load(loaded: DataFrame, entity: Entity, at: datetime, load_id: str, path: str) -> None:
    """Note the days, and files if any, of ``loaded`` as loaded: from now on the rows of ``load_id`` count."""
    name = F.col("file_name") if "file_name" in loaded.columns else F.lit(None).cast("string")
    append_table(
        loaded.select(
            name.alias("file_name"),
            F.lit(entity.name).alias("entity"),
            PARTITION,
            F.lit(at).cast("timestamp").cast("timestamp_ntz").alias("loaded_at"),
            F.lit(load_id).alias(LOAD_ID),
        ),
        path,
        LOG_SCHEMA,
    )


def _log_days(spark: SparkSession, days: Iterable[date], entity: Entity, at: datetime, load_id: str, path: str) -> None:
    _log_load(spark.createDataFrame([(d,) for d in sorted(days)], f"{PARTITION} date"), entity, at, load_id, path)


def _history_batch(staged: DataFrame, entity: Entity, at: datetime, load_id: str) -> DataFrame:
    columns = [*entity.columns, "ingestion_timestamp", LOAD_ID, PARTITION]
    return stamp_load_time(staged, at).withColumn(LOAD_ID, F.lit(load_id)).select(*columns)


def history_rows(spark: SparkSession, path: str, entity: Entity, log_path: str | None = None) -> DataFrame:
    """Rows of ended loads with their load id: history columns and ``load_id``."""
    schema = StructType(entity.csv_schema.fields).add("ingestion_timestamp", "timestamp").add(LOAD_ID, "string")
    rows = read_table(spark, path, schema.add(PARTITION, "date"))
    ended = read_load_log(spark, log_path or load_log_path(path)).select(F.col(LOAD_ID).alias("ended"))
    # History from before loads had ids stays valid. One short id per run is broadcast.
    ended = ended.union(spark.createDataFrame([(None,)], "ended string")).distinct()
    return rows.join(F.broadcast(ended), F.col(LOAD_ID).eqNullSafe(F.col("ended")), "left_semi").select(
        *history_columns(entity), LOAD_ID
    )


def read_history(spark: SparkSession, path: str, entity: Entity, log_path: str | None = None) -> DataFrame:
    """History as it counts: the rows of every load that is in the load log."""
    return history_rows(spark, path, entity, log_path).select(*history_columns(entity))


def loaded_days(spark: SparkSession, history_path: str, entity: Entity) -> set[date]:
    """Days that history holds, from its load log: one small row per day and load."""
    logged = {r[0] for r in read_load_log(spark, load_log_path(history_path)).select(PARTITION).distinct().collect()}
    if logged or try_read_table(spark, history_path) is None:
        return logged
    # A table written before loads were logged.
    return {r[0] for r in read_history(spark, history_path, entity).select(PARTITION).distinct().collect()}


def load_history(
    spark: SparkSession,
    staged: DataFrame,
    entity: Entity,
    history_path: str,
    at: datetime | None = None,
    days: Iterable[date] | None = None,
    replace: Iterable[date] = (),
) -> set[date]:
    """Append staged days that history does not hold yet; return the days written.

    Logged days are skipped, except the days in ``replace``, whose history
    partition is rewritten from the staged rows (to repair a day, or to empty it
    when it has no staged rows any more). Pass ``days`` when the caller knows
    which days ``staged`` holds, to skip scanning for them.
    """
    at, load_id, log_path = at or now_utc(), uuid4().hex, load_log_path(history_path)
    done = loaded_days(spark, history_path, entity)
    if days is None:
        days = {r[0] for r in staged.select(PARTITION).distinct().collect()}
    days = set(days)
    redo = days & set(replace) & done
    new = days - done
    if new:
        batch = staged.filter(F.col(PARTITION).isin(sorted(new)))
        append_partitions(_history_batch(batch, entity, at, load_id), history_path, added=[LOAD_ID, *entity.added])
    if new | redo:
        # Replaced days are logged first: until their new rows are there, the old ones count.
        _log_days(spark, new | redo, entity, at, load_id, log_path)
    if redo:
        batch = staged.filter(F.col(PARTITION).isin(sorted(redo)))
        replace_days(_history_batch(batch, entity, at, load_id), history_path, redo)
    return new | redo


def load_changed_feed(
    spark: SparkSession, landing_root: str, table_root: str, entity: Entity, days: Iterable[date] | None = None
) -> DataFrame:
    """Load landing files of any layout that ``entity`` declares into its history table; return the history.

    For a feed whose columns were added, dropped or reordered: declare the columns of
    all layouts, new ones last and in ``added``. Days loaded before the change stay as
    they are and read back with NULL in the new columns. ``days`` defaults to all
    landed days; loaded ones are skipped.
    """
    history, staging = layer_path(table_root, BRONZE, entity.name), layer_path(table_root, STAGED, entity.name)
    landed = landed_days(spark, landing_root, entity) if days is None else set(days)
    new = landed - (loaded_days(spark, history, entity) if try_read_table(spark, history) is not None else set())
    if new:
        write_staged(read_landing_by_header(spark, landing_root, entity, new), entity, new, staging)
        staged = read_staged(spark, staging, entity).filter(F.col(PARTITION).isin(sorted(new)))
        load_history(spark, staged, entity, history, days=new)
    return read_history(spark, history, entity)


def load_new_files(
    feed_rows: DataFrame,
    entity: Entity,
    history_path: str,
    log_path: str,
    at: datetime | None = None,
) -> DataFrame:
    """Append to history the landed files the load log does not list, then log them.

    The files not yet loaded come from one row per file (a column-pruned
    aggregation) and the load log; landed rows are kept by a semi-join with them,
    however many they are, and read only from these files' days. Files are staged
    within their batch day. Returns the rows this run appended.

    A run that stops before its files are logged has loaded nothing: readers of
    history ignore its rows, and the next run loads the files again.
    """
    spark = feed_rows.sparkSession
    at, load_id = at or now_utc(), uuid4().hex
    loaded = read_load_log(spark, log_path).filter(F.col("entity") == entity.name).select("file_name").distinct()
    files = checkpoint(
        feed_rows.groupBy("file_name")
        .agg(F.first("process_date").alias("process_date"), F.count(F.lit(1)).alias("_n"))
        .join(loaded, "file_name", "left_anti")
    )
    days = sorted(r[0] for r in files.select("process_date").distinct().collect())
    if not days:
        return stamp_load_time(stage(feed_rows.limit(0), entity), at).select(*history_columns(entity))
    rows = join_splitting_hot_keys(
        feed_rows.filter(F.col(PARTITION).isin(days)),
        files.select("file_name"),
        "file_name",
        "left_semi",
        entity.columns,
        hot=hot_keys_from_counts(files, "file_name", shuffle_partitions(feed_rows)),
    )
    append_partitions(_history_batch(stage(rows, entity), entity, at, load_id), history_path, added=[LOAD_ID], rebalance=False)
    _log_load(files, entity, at, load_id, log_path)
    return (
        history_rows(spark, history_path, entity, log_path)
        .filter(F.col(LOAD_ID) == load_id)
        .select(*history_columns(entity))
    )


def reload_day(
    day_rows: DataFrame,
    entity: Entity,
    day: date,
    history_path: str,
    log_path: str,
    at: datetime | None = None,
) -> None:
    """Replace one batch day of history with a fresh staging of all its files.

    Only partition ``day`` is rewritten; the reload is recorded in the load log.
    """
    at, load_id = at or now_utc(), uuid4().hex
    rows = day_rows.filter(F.col("process_date") == F.lit(day))
    files = checkpoint(
        rows.groupBy("file_name").agg(F.first("process_date").alias("process_date"))
    )
    if files.isEmpty():
        raise EmptyBatch(f"no {entity.name} rows for {day}; refusing to replace the day")
    _log_load(files, entity, at, load_id, log_path)
    write_partitions(_history_batch(stage(rows, entity), entity, at, load_id), history_path, rebalance=False)


# --- Current tables ------------------------------------------------------------


def current_of_day(rows: DataFrame, entity: Entity, at: datetime | None = None) -> DataFrame:
    """Silver rows contributed by one batch of landed rows (ids present, valid only)."""
    stamped = stamp_load_time(rows.select(*entity.columns, "process_date"), at)
    if entity is TRANSACTIONS:
        return clean_transactions(current_rows(valid_transactions(stamped), entity))
    if entity is ACCOUNTS:
        return clean_accounts(current_rows(stamped, entity))
    return clean_customers(current_rows(stamped, entity))


def merge_current(existing: DataFrame | None, incoming: DataFrame, key: str) -> DataFrame:
    """Merge silver rows into a silver table: per key the newest ``process_date`` wins.

    On the same day the existing row is kept, so merging a day twice changes
    nothing, and a late file of an older day never replaces a newer row.
    """
    if existing is None:
        return incoming
    both = existing.withColumn("_incoming", F.lit(0)).unionByName(
        incoming.withColumn("_incoming", F.lit(1))
    )
    return keep_first(
        both, [key], [F.col("process_date").desc_nulls_last(), F.col("_incoming")]
    ).drop("_incoming")


def upsert_current(
    spark: SparkSession, path: str, day_rows: DataFrame, entity: Entity, at: datetime | None = None
) -> DataFrame:
    """Merge landed rows of a new batch into the silver table at ``path`` in place.

    The merged rows are complete in the shared folder before the table is
    touched. If a run is stopped while it writes the table, build it again from
    history, as ``refresh_reports`` does by itself.
    """
    existing = try_read_table(spark, path)
    incoming = current_of_day(day_rows, entity, at)
    if existing is None:
        overwrite_table(incoming, path)
    else:
        overwrite_table(stored(merge_current(existing.select(*incoming.columns), incoming, entity.key), "merged"), path)
    return read_table(spark, path).select(*incoming.columns)


def upsert_current_by_day(
    spark: SparkSession, path: str, day_rows: DataFrame, entity: Entity, at: datetime | None = None
) -> DataFrame:
    """``merge_current_by_day`` for the landed rows of a new batch; returns the table."""
    incoming = current_of_day(day_rows, entity, at)
    merge_current_by_day(spark, path, incoming, entity)
    return read_table(spark, path).select(*incoming.columns)


def merge_current_by_day(spark: SparkSession, path: str, incoming: DataFrame, entity: Entity) -> None:
    """Merge silver rows into a current table partitioned by day.

    The table at ``path`` is partitioned by the survivor's ``process_date``. A
    merge reads only the key and day of the existing rows to find keys that
    arrive again; it rewrites the days holding replaced rows and writes the new
    rows, and leaves every other day untouched. For transactions, whose ids
    rarely repeat, the daily cost then follows the new day, not the table.
    Same rules as ``upsert_current``: per key the newest day wins and on the
    same day the existing row stays, so merging a day twice changes nothing.
    """
    cols = incoming.columns
    key = entity.key
    existing = try_read_table(spark, path)
    if existing is None:
        write_partitions(incoming, path)
        return
    arriving = incoming.select(key, F.col(PARTITION).alias("_arriving_day"))
    # Existing (key, day) of keys that arrive again: small next to the table.
    clash = stored(existing.select(key, PARTITION).join(arriving, key), "arriving-again")
    stays = clash.filter(F.col(PARTITION) >= F.col("_arriving_day")).select(key)
    replaced = clash.filter(F.col(PARTITION) < F.col("_arriving_day")).select(key, PARTITION)
    replaced_days = sorted({r[0] for r in replaced.select(PARTITION).distinct().collect()})
    out = incoming.join(stays, key, "left_anti")
    if replaced_days:
        remaining = (
            existing.filter(F.col(PARTITION).isin(replaced_days))
            .join(replaced.select(key), key, "left_anti")
            .select(*cols)
        )
        out = out.unionByName(remaining)
    out = stored(out, "merged")
    replace_days(out, path, replaced_days)


# --- End-to-end refresh ------------------------------------------------------------


def _noted_loads(spark: SparkSession, silver_path: str) -> set[str]:
    """Loads that the current table holds; none while it is being written or after a run that stopped then."""
    noted = try_read_table(spark, load_log_path(silver_path), StructType().add(LOAD_ID, "string"))
    return set() if noted is None else {r[0] for r in noted.collect()}


def _note_loads(spark: SparkSession, silver_path: str, loads: Iterable[str]) -> None:
    rows = spark.createDataFrame([(load,) for load in sorted(loads)], f"{LOAD_ID} string")
    overwrite_table(rows.coalesce(1), load_log_path(silver_path))


def forget_current(spark: SparkSession, entity: Entity, table_root: str) -> None:
    """Have the next update build the current table from history, whatever its mode."""
    _note_loads(spark, layer_path(table_root, SILVER, entity.name), [])


def write_current(rows: DataFrame, entity: Entity, path: str) -> None:
    """Write a whole current table in its layout.

    Transaction ids rarely repeat, so the current transactions grow with history;
    they are partitioned by the survivor's day, and a merge rewrites only the days
    it touches.
    """
    if entity is TRANSACTIONS:
        (
            rows.hint("rebalance", PARTITION)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy(PARTITION)
            .parquet(path)
        )
    else:
        overwrite_table(rows, path)


def update_current(
    spark: SparkSession, entity: Entity, table_root: str, incremental: bool = False
) -> DataFrame:
    """Bring the current table of one entity up to date with its history; return it as written.

    What the table holds is noted as a list of loads. With ``incremental`` only the
    rows of later loads are merged (per key the newest day's survivor wins). The
    note is emptied before the table is touched and written when it is complete, so
    after a stopped run, in either mode, the table is built from history again.
    """
    history = layer_path(table_root, BRONZE, entity.name)
    silver_path = layer_path(table_root, SILVER, entity.name)
    rows = history_rows(spark, history, entity)
    log = read_load_log(spark, load_log_path(history))
    ended = {r[0] for r in log.select(LOAD_ID).distinct().collect()}
    held = _noted_loads(spark, silver_path) if incremental else set()
    build = SILVER_BUILDERS[entity.name]
    schema = build(rows.drop(LOAD_ID)).schema
    if not held or not held <= ended:
        _note_loads(spark, silver_path, [])
        write_current(build(rows.drop(LOAD_ID)), entity, silver_path)
        _note_loads(spark, silver_path, ended)
    elif ended - held:
        later = F.col(LOAD_ID).isin(sorted(ended - held))
        days = sorted(r[0] for r in log.filter(later).select(PARTITION).distinct().collect())
        new = rows.filter(F.col(PARTITION).isin(days) & later).drop(LOAD_ID)
        if entity is TRANSACTIONS:
            _note_loads(spark, silver_path, [])
            merge_current_by_day(spark, silver_path, build(new), entity)
        else:
            existing = read_table(spark, silver_path, schema).select(*schema.names)
            merged = stored(merge_current(existing, build(new), entity.key), "merged")
            _note_loads(spark, silver_path, [])
            overwrite_table(merged, silver_path)
        _note_loads(spark, silver_path, ended)
    return read_table(spark, silver_path, schema).select(*CURRENT_COLUMNS[entity.name])


def holds_history(spark: SparkSession, entity: Entity, table_root: str) -> bool:
    """Whether the current table is complete and up to date with its history."""
    log = read_load_log(spark, load_log_path(layer_path(table_root, BRONZE, entity.name)))
    held = _noted_loads(spark, layer_path(table_root, SILVER, entity.name))
    return bool(held) and held == {r[0] for r in log.select(LOAD_ID).distinct().collect()}


def renew_current(spark: SparkSession, entity: Entity, table_root: str, ids: DataFrame) -> DataFrame:
    """Find the current rows of the keys ``ids`` anew after their history changed; return the table.

    All other rows must be right already (``holds_history`` before the change). Of a
    table kept by day, only days that lose or gain a row are written. A stopped run
    leaves a table that the next update builds from history.
    """
    key, columns = entity.key, CURRENT_COLUMNS[entity.name]
    silver_path = layer_path(table_root, SILVER, entity.name)
    history = layer_path(table_root, BRONZE, entity.name)
    ids = stored(ids.select(key).filter(F.col(key).isNotNull()).distinct(), "renewed-keys")
    rows = join_splitting_hot_keys(read_history(spark, history, entity), ids, key, "left_semi", entity.columns)
    found = stored(SILVER_BUILDERS[entity.name](rows).select(*columns), "renewed-rows")
    existing = read_table(spark, silver_path, found.schema).select(*columns)
    days = None
    if entity.name == TRANSACTIONS.name:
        lost = existing.select(key, PARTITION).join(ids, key, "left_semi").select(PARTITION)
        days = sorted(r[0] for r in lost.union(found.select(PARTITION)).distinct().collect())
        existing = existing.filter(F.col(PARTITION).isin(days))
    table = stored(existing.join(ids, key, "left_anti").unionByName(found), "renewed")
    _note_loads(spark, silver_path, [])
    if days is None:
        overwrite_table(table, silver_path)
    else:
        replace_days(table, silver_path, days)
    log = read_load_log(spark, load_log_path(history))
    _note_loads(spark, silver_path, {r[0] for r in log.select(LOAD_ID).distinct().collect()})
    return read_table(spark, silver_path, found.schema).select(*columns)


def _refresh_entity(
    spark: SparkSession,
    entity: Entity,
    landing_root: str,
    table_root: str,
    days: list[date],
    at: datetime,
    incremental: bool = False,
    replace: Iterable[date] = (),
) -> DataFrame:
    """Stage, load and update the current table of one entity; return it as written.

    Days in ``replace`` take their history from the landing files again. Rows that the
    corrected day no longer has cannot be merged away, so the current table is then
    rebuilt, or with ``incremental`` the keys that the day had or has are found anew.
    """
    replace = set(replace)
    staging = layer_path(table_root, STAGED, entity.name)
    stage_landing(spark, landing_root, entity, days, staging, replace)
    staged = read_staged(spark, staging, entity).filter(F.col(PARTITION).isin(days))
    history, touched = layer_path(table_root, BRONZE, entity.name), None
    if replace:
        if incremental and holds_history(spark, entity, table_root):
            old = read_history(spark, history, entity).filter(F.col(PARTITION).isin(sorted(replace)))
            touched = stored(old.select(entity.key).union(staged.select(entity.key)).distinct(), "touched-keys")
        forget_current(spark, entity, table_root)
    load_history(spark, staged, entity, history, at, days, replace)
    if touched is not None:
        return renew_current(spark, entity, table_root, touched)
    return update_current(spark, entity, table_root, incremental)


def refresh_reports(
    spark: SparkSession,
    landing_root: str,
    table_root: str,
    days: Iterable[date] | None = None,
    incremental: bool = False,
    replace: Iterable[date] = (),
    expectations: Iterable[Expectation] = (),
) -> DataFrame:
    """Landing files of ``days`` to staging, history, silver and the four reports.

    ``days`` defaults to every day with a landing file of any entity. Each
    entity's days are staged in one multi-file scan, history takes each day
    once, and silver and gold are rebuilt from the whole history (silver is
    written once and read back by all reports). Returns the customer 360 view.

    ``incremental=True`` merges only the newly loaded days into the current
    tables (see ``update_current``): the daily cost then follows the size of
    the current tables and the new day, not of the whole history.

    ``replace`` names days whose landing files were corrected after they were
    loaded: history takes them anew and everything after it follows. A corrected
    file may hold no rows; that entity then has none on that day.

    ``expectations`` are checked on the current tables (``silver_customers``, ...) and
    their results written as the table ``expectations`` beside the reports. When a
    required one fails, the run stops there and the reports stay as they were.

    The three entity branches are independent, and so are the four reports;
    each group is submitted from its own threads so their Spark jobs share the
    cluster instead of queueing behind each other.
    """
    if days is None:
        days = set().union(*(landed_days(spark, landing_root, e) for e in ENTITIES.values()))
    replace = set(replace)
    days = sorted(set(days) | replace)
    at = now_utc()
    with ThreadPoolExecutor(max_workers=len(ENTITIES)) as pool:
        futures = {
            name: pool.submit(
                _refresh_entity, spark, e, landing_root, table_root, days, at, incremental, replace
            )
            for name, e in ENTITIES.items()
        }
        silver = {name: f.result() for name, f in futures.items()}
    expectations = list(expectations)
    if expectations:
        tables = {f"{SILVER}_{name}": rows for name, rows in silver.items()}
        enforce(tables, expectations, layer_path(table_root, GOLD, "expectations"))
    return write_reports(spark, silver, table_root)


def write_reports(
    spark: SparkSession, silver: dict[str, DataFrame], table_root: str, without: Iterable[str] = ()
) -> DataFrame:
    """Write the four reports over the current tables, but those named in ``without``; return the customer 360 view."""
    c, a, t = silver[CUSTOMERS.name], silver[ACCOUNTS.name], silver[TRANSACTIONS.name]
    gold = {
        "account_balance_summary": reports.account_balance_summary(a),
        "transaction_type_summary": reports.transaction_type_summary(t),
        "customer_transaction_summary": reports.customer_transaction_summary(c, t),
        "customer_account_360": reports.customer_account_360(c, a, t),
    }
    with ThreadPoolExecutor(max_workers=len(gold)) as pool:
        writes = [
            pool.submit(overwrite_table, df, layer_path(table_root, GOLD, name))
            for name, df in gold.items()
            if name not in without
        ]
        for w in writes:
            w.result()
    return read_table(spark, layer_path(table_root, GOLD, "customer_account_360"))


def synthesize_landing(
    spark: SparkSession, landing_root: str, rows: int, days: Iterable[date], seed: int = 1
) -> None:
    """Write synthesized dirty feeds for ``days`` as landing files under ``landing_root``.

    ``rows`` customers and accounts and ten times as many transactions per day;
    see ``operators.synth.synthesize_feeds``. Handy for exercising the whole
    pipeline from CSV at any size.
    """
    for i, day in enumerate(sorted(set(days))):
        feeds = synthesize_feeds(spark, rows, day, seed + i)
        for e in ENTITIES.values():
            write_landing(feeds[e.name], e, landing_root)


# --- Jobs over a data folder of landed feed tables ----------------------------------


def load_feed(spark: SparkSession, data_dir: str, entity: Entity, table_root: str) -> DataFrame:
    """Stage every day of a landed feed table, load it into history and return the history."""
    staging = layer_path(table_root, STAGED, entity.name)
    feed = read_feed(spark, data_dir, entity)
    days = {r[0] for r in feed.select("process_date").distinct().collect()}
    write_staged(feed, entity, days, staging)
    history = layer_path(table_root, BRONZE, entity.name)
    load_history(spark, read_staged(spark, staging, entity), entity, history, days=days)
    return read_history(spark, history, entity)


def _bronze(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    return load_feed(spark, data_dir, entity, new_workspace(spark, f"bronze_{entity.name}"))


def bronze_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every customer day and load it into an empty history table, once."""
    return _bronze(spark, data_dir, CUSTOMERS)


def bronze_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every account day and load it into an empty history table, once."""
    return _bronze(spark, data_dir, ACCOUNTS)


def bronze_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every transaction day and load it into an empty history table, once."""
    return _bronze(spark, data_dir, TRANSACTIONS)


def load_new_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed transaction files the load log does not list yet.

    The job keeps its own copy of the load log, starting from the data
    folder's log, and returns the rows this run appended to history.
    """
    root = new_workspace(spark, "load_new_batches")
    log_path = f"{root}/load_log"
    append_table(read_loaded_batches(spark, data_dir), log_path, LOG_SCHEMA)
    return load_new_files(
        read_feed(spark, data_dir, TRANSACTIONS),
        TRANSACTIONS,
        layer_path(root, BRONZE, TRANSACTIONS.name),
        log_path,
    )


# --- Result SQL (DuckDB) ----------------------------------------------------

STAGED_CUSTOMERS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT customer_id, first_name, last_name, email, phone, city, country, updated_at,
         process_date,
         row_number() OVER (PARTITION BY process_date, customer_id
                            ORDER BY {CUSTOMER_ORDER_SQL}) AS rn
  FROM customer_feed) WHERE rn = 1
"""

STAGED_ACCOUNTS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT account_id, customer_id, account_type, balance, created_at, process_date,
         row_number() OVER (PARTITION BY process_date, account_id
                            ORDER BY {ACCOUNT_ORDER_SQL}) AS rn
  FROM account_feed) WHERE rn = 1
"""

STAGED_TRANSACTIONS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT transaction_id, account_id, customer_id, amount, transaction_type, merchant,
         transaction_date, process_date,
         row_number() OVER (PARTITION BY process_date, transaction_id
                            ORDER BY {TRANSACTION_ORDER_SQL}) AS rn
  FROM transaction_feed) WHERE rn = 1
"""

_NO_TIME = ", CAST(NULL AS TIMESTAMPTZ) AS ingestion_timestamp"

BRONZE_CUSTOMERS_SQL = f"SELECT *{_NO_TIME} FROM ({STAGED_CUSTOMERS_SQL})"
BRONZE_ACCOUNTS_SQL = f"SELECT *{_NO_TIME} FROM ({STAGED_ACCOUNTS_SQL})"
BRONZE_TRANSACTIONS_SQL = f"SELECT *{_NO_TIME} FROM ({STAGED_TRANSACTIONS_SQL})"

LOAD_NEW_BATCHES_SQL = f"""
SELECT *{_NO_TIME} FROM ({STAGED_TRANSACTIONS_SQL.replace(
    "FROM transaction_feed)",
    "FROM transaction_feed WHERE file_name NOT IN "
    "(SELECT file_name FROM loaded_batches WHERE entity = 'transactions'))",
)})
"""
