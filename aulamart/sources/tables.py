"""The table store: RAW and mart tables as Parquet folders under one root, named in the catalog.

Layout under ``root``::

    raw/<raw_table>/                    the append-only all-text RAW table
    raw/_versions/<run>/                RAW after its rows were replaced
    raw/_commits/                       one JSON record per replacement
    mart/runs/<run>/<table>/            every published version of a mart table
    mart/_commits/                      one JSON record per table per publish; a table that was
                                        extended names all its runs, as ``{first,second}``

RAW is an external Parquet table with an explicit ``LOCATION``, so registering it
again in a new session (``CREATE TABLE IF NOT EXISTS``) re-attaches its rows.

Mart tables are never overwritten in place: if a write fails midway under
``mode("overwrite")`` the old data is already gone. A publish instead writes every
table of the batch into a new run folder, then appends one commit file naming them;
the commit file appears whole when Spark's output committer finishes the job, so a
reader resolving names through the commit log sees either all tables of the batch or
none. Each name is then repointed with a view over its committed folder, one after
another; a reader that needs one consistent mart takes all locations from
:func:`latest_run`. Old runs stay readable until :func:`remove_runs` deletes them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aulamart.activity import RAW_COLUMNS, RAW_DDL, RAW_SCHEMA, RAW_TABLE
from aulamart.sources.files import remove_folder

COMMIT = "run string, committed string, table_name string, location string"


@dataclass(frozen=True)
class Store:
    """Where the RAW and mart tables live, and their catalog namespaces."""

    root: str
    raw_db: str = "raw"
    mart_db: str = "mart"
    raw_table: str = RAW_TABLE

    @property
    def raw_location(self) -> str:
        return f"{self.root}/raw/{self.raw_table}"

    @property
    def raw_name(self) -> str:
        return f"{self.raw_db}.{self.raw_table}"

    def mart_name(self, table: str) -> str:
        return f"{self.mart_db}.{table}"

    @property
    def commits_location(self) -> str:
        return f"{self.root}/mart/_commits"

    @property
    def raw_commits_location(self) -> str:
        return f"{self.root}/raw/_commits"

    def run_location(self, run: str, table: str) -> str:
        return f"{self.root}/mart/runs/{run}/{table}"


def _quote(path: str) -> str:
    return path.replace("'", "\\'")


def provision(spark: SparkSession, store: Store) -> None:
    """Create both namespaces and the empty 18-column text RAW table when absent.

    Existing RAW rows are never touched; running it again changes nothing.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {store.raw_db}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {store.mart_db}")
    if spark.catalog.tableExists(store.raw_name):
        return
    # Streamed batches lie in folders of their own below the table's.
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {store.raw_name} ({RAW_DDL}) USING parquet "
        f"OPTIONS (recursiveFileLookup 'true') LOCATION '{_quote(current_raw_location(spark, store))}'"
    )


def current_raw_location(spark: SparkSession, store: Store) -> str:
    """Where RAW's rows lie: in its first folder, or in the last version that replaced it."""
    last = _commits(spark, store.raw_commits_location).orderBy(F.desc("committed")).first()
    return last["location"] if last else store.raw_location


def replace_raw(spark: SparkSession, store: Store, rows: DataFrame) -> None:
    """Put ``rows``, which may come from RAW itself, in place of all rows of RAW.

    They are written to a new version first, so RAW stays readable in full if that fails.
    """
    provision(spark, store)
    run = new_run_id()
    location = f"{store.root}/raw/_versions/{run}"
    rows.select(*[F.col(c).cast("string") for c in RAW_COLUMNS]).write.parquet(location)
    _log_commit(spark, store.raw_commits_location, run, {store.raw_table: location})
    spark.sql(f"ALTER TABLE {store.raw_name} SET LOCATION '{_quote(location)}'")
    spark.catalog.refreshTable(store.raw_name)


def put_raw_batch(spark: SparkSession, store: Store, batch: str, records: DataFrame) -> None:
    """Add the records of a named batch to RAW; the same batch written again replaces itself."""
    records = records.select(*[F.col(c).cast("string") for c in RAW_COLUMNS])
    records.write.mode("overwrite").parquet(f"{current_raw_location(spark, store)}/batch-{batch}")
    spark.catalog.refreshTable(store.raw_name)


def reset_raw(spark: SparkSession, store: Store) -> None:
    """Replace RAW with an empty table of the same schema; the mart is not touched."""
    provision(spark, store)
    spark.createDataFrame([], RAW_SCHEMA).write.insertInto(store.raw_name, overwrite=True)
    spark.catalog.refreshTable(store.raw_name)


def append_raw(spark: SparkSession, store: Store, records: DataFrame) -> None:
    """Append records to RAW by position (the first 18 columns, in RAW order)."""
    provision(spark, store)
    records.select(*[F.col(c).cast("string") for c in RAW_COLUMNS]).write.insertInto(store.raw_name)
    spark.catalog.refreshTable(store.raw_name)


def raw(spark: SparkSession, store: Store) -> DataFrame:
    """The RAW table, read by its qualified name."""
    return spark.table(store.raw_name)


def raw_rows(spark: SparkSession, store: Store) -> int:
    return raw(spark, store).count()


def register_table(spark: SparkSession, name: str, location: str, ddl: str = RAW_DDL) -> DataFrame:
    """Register existing Parquet data under a qualified name and read it by that name."""
    database = name.split(".")[0]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet OPTIONS (recursiveFileLookup 'true') LOCATION '{_quote(location)}'")
    return spark.table(name)


def new_run_id() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


#: The run folders that this process has begun, by store; only these may be removed.
_begun: dict[str, set[str]] = {}


def write_run(store: Store, run: str, tables: Mapping[str, DataFrame], partition_by: Mapping[str, str] | None = None) -> dict[str, str]:
    """Write every table of a batch into the run folder; nothing is published yet."""
    _begun.setdefault(store.root, set()).add(run)
    locations = {}
    for name, df in tables.items():
        location = store.run_location(run, name)
        writer = df.write.mode("errorifexists")
        if partition_by and name in partition_by:
            writer = writer.partitionBy(partition_by[name])
        writer.parquet(location)
        locations[name] = location
    return locations


def commit_run(spark: SparkSession, store: Store, run: str, locations: Mapping[str, str]) -> None:
    """Record the batch as published: one commit file, written atomically by the committer."""
    _log_commit(spark, store.commits_location, run, locations)
    _point_views(spark, store, locations)


def _log_commit(spark: SparkSession, log: str, run: str, locations: Mapping[str, str | None]) -> None:
    committed = dt.datetime.now(dt.timezone.utc).isoformat()
    rows = [(run, committed, name, loc) for name, loc in locations.items()]
    spark.createDataFrame(rows, COMMIT).coalesce(1).write.mode("append").json(log)


def publish(
    spark: SparkSession,
    store: Store,
    tables: Mapping[str, DataFrame],
    partition_by: Mapping[str, str] | None = None,
) -> str:
    """Write all ``tables`` to a new run, then publish them together.

    If any write fails, nothing is committed and readers keep the previous versions.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {store.mart_db}")
    run = new_run_id()
    locations = write_run(store, run, tables, partition_by)
    commit_run(spark, store, run, locations)
    return run


def _commits(spark: SparkSession, log: str) -> DataFrame:
    """A commit log; empty before the first commit."""
    try:
        return spark.read.schema(COMMIT).json(log)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], COMMIT)


def published_runs(spark: SparkSession, store: Store) -> DataFrame:
    """The tables of every published run that was not removed: number, run, committed, table_name, location.

    Runs are numbered from 1 in the order of their publication; a removed run keeps its number.
    """
    log = _commits(spark, store.commits_location)
    runs = log.groupBy("run").agg(F.min("committed").alias("first"), F.bool_or(F.col("location").isNull()).alias("removed"))
    # One row per publication, however large the tables are.
    runs = runs.withColumn("number", F.row_number().over(Window.orderBy("first", "run"))).where("NOT removed")
    return log.join(runs, "run").select("number", "run", "committed", "table_name", "location")


def committed_locations(spark: SparkSession, store: Store) -> dict[str, str]:
    """The location of every mart table as committed last."""
    last = F.max(F.struct("committed", "run", "location"))["location"].alias("location")
    return dict(published_runs(spark, store).groupBy("table_name").agg(last).collect())


def extended_location(store: Store, location: str, run: str, table: str) -> str:
    """Where a table lies that has the rows at ``location`` and those that ``run`` adds."""
    runs = location.removeprefix(f"{store.root}/mart/runs/").removesuffix(f"/{table}").strip("{}")
    return store.run_location(f"{{{runs},{run}}}", table)


def latest_run(spark: SparkSession, store: Store, names: Collection[str]) -> dict[str, str]:
    """The locations of these tables in the last committed run that holds all of them."""
    runs = published_runs(spark, store).where(F.col("table_name").isin(*names)).groupBy("run").agg(
        F.max("committed").alias("committed"),
        F.map_from_entries(F.collect_list(F.struct("table_name", "location"))).alias("locations"),
    )
    last = runs.where(F.size("locations") == len(names)).orderBy(F.desc("committed"), F.desc("run")).first()
    if last is None:
        raise LookupError(f"no published run below {store.root} holds {', '.join(names)}")
    return last["locations"]


def remove_runs(spark: SparkSession, store: Store, keep: int = 2) -> list[str]:
    """Delete the data of runs other than the last ``keep`` that published each table; their names come back.

    What failed or rejected runs left behind goes too. Only runs that this process wrote are deleted,
    so no rebuild may be under way in it. A removed run is logged before its data goes: a removal
    that stops midway leaves the kept runs whole and can be repeated.
    """
    last = Window.partitionBy("table_name").orderBy(F.desc("committed"), F.desc("run"))
    published = published_runs(spark, store).withColumn("age", F.row_number().over(last)).select("run", "table_name", "location", "age").collect()
    # A kept table may consist of rows from several runs.
    needed = [row["location"] for row in published if row["age"] <= keep]
    kept = {run for run in _begun.get(store.root, set()) if any(run in location for location in needed)}
    listed = {row["run"] for row in published}
    gone = sorted(_begun.get(store.root, set()) - kept)
    for run in gone:
        if run in listed:
            _log_commit(spark, store.commits_location, run, {row["table_name"]: None for row in published if row["run"] == run})
        remove_folder(spark, f"{store.root}/mart/runs/{run}")
        _begun[store.root].discard(run)
    return gone


def _point_views(spark: SparkSession, store: Store, locations: Mapping[str, str]) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {store.mart_db}")
    for name, loc in locations.items():
        spark.sql(f"CREATE OR REPLACE VIEW {store.mart_name(name)} AS SELECT * FROM parquet.`{loc}`")


def attach_mart(spark: SparkSession, store: Store) -> dict[str, str]:
    """Point each mart name at its latest committed folder (also after a restart)."""
    locations = committed_locations(spark, store)
    _point_views(spark, store, locations)
    return locations


def table(spark: SparkSession, name: str) -> DataFrame:
    """Read a stored table or view by its qualified name."""
    return spark.table(name)


def row_count(df: DataFrame) -> int:
    return df.count()
