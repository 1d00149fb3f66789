"""Daily marts kept in stored tables and brought up to date load by load.

Two ways: restating, after which every mart equals a full rebuild over all extracts landed so far, and appending, where a
load only adds later dates and a stored day never changes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from cirrus.functions.values import iso_date, utc_date
from cirrus.operators.commits import commit_loads, read_loads, visible_loads, write_load
from cirrus.operators.incremental import newer_than_cursor, replace_rows
from cirrus.operators.joins import join_null_safe
from cirrus.operators.windows import pick_max
from cirrus.plans import marts, staging
from cirrus.plans.append_new import added_days, batch_ends
from cirrus.session import new_work_path, run_together, stage_table
from cirrus.sources.tables import read_table, scan_raw

KEY = ["station_code", "date"]
MARTS = ["daily_summary", "daily_snapshot", "daily_trends", "extreme_days"]
BUCKET = "station_bucket"


# ---------------------------------------------------------------- restating

def _differs(field: str, kind) -> Column:
    old, new = F.col(f"old.{field}"), F.col(f"new.{field}")
    if isinstance(kind, DoubleType):
        return ~F.coalesce(F.abs(old - new) <= 1e-9, old.isNull() & new.isNull())
    return ~old.eqNullSafe(new)


def count_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row comparing two versions of a mart by station and date: ``inserted``, ``changed``, ``removed`` and ``stored`` rows."""
    fields = [f for f in after.schema.fields if f.name not in KEY]
    packed = F.struct(*[f.name for f in fields])
    both = join_null_safe(before.select(*KEY, packed.alias("old")), after.select(*KEY, packed.alias("new")), KEY, "full")
    differs = reduce(Column.__or__, [_differs(f.name, f.dataType) for f in fields])
    return both.agg(
        F.count_if(F.col("old").isNull()).alias("inserted"),
        F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull() & differs).alias("changed"),
        F.count_if(F.col("new").isNull()).alias("removed"),
        F.count_if(F.col("new").isNotNull()).alias("stored"))


def with_bucket(rows: DataFrame, buckets: int) -> DataFrame:
    """``rows`` with the bucket of their station, one of ``buckets``."""
    return rows.withColumn(BUCKET, F.pmod(F.xxhash64(F.coalesce(F.col("station_code"), F.lit(""))), F.lit(buckets)))


def of_stations(rows: DataFrame, touched: DataFrame) -> DataFrame:
    """The rows of the ``touched`` stations; a missing station code is a station too."""
    return join_null_safe(rows, touched.select("station_code"), ["station_code"], "left_semi")


def restated_dates(days: DataFrame, before: DataFrame | None, known: DataFrame) -> DataFrame:
    """Stations and dates whose summary may change: those of the new ``days``, and those with gaps that are now filled from other values."""
    segment = ["station_code", "forecast_date"]
    changed = days.select(*segment)
    if before is not None:
        sources = F.struct(*[f"{side}_{c}" for c in staging.FILLED_COLUMNS for side in ("before", "after")])
        both = join_null_safe(known.where("gaps").select(*segment, sources.alias("new")), before.select(*segment, sources.alias("old")), segment)
        changed = changed.unionByName(both.where(~F.col("new").eqNullSafe(F.col("old"))).select(*segment))
    return changed.select("station_code", iso_date("forecast_date").alias("date")).where("date IS NOT NULL").distinct()


def refresh_stations(landed: DataFrame, load: DataFrame, history: DataFrame, touched: DataFrame, targets: dict[str, str],
                     known_path: str, buckets: int) -> dict[str, tuple[DataFrame | None, DataFrame, DataFrame]]:
    """Brings the stored daily marts up to date for the ``touched`` stations (``station_code`` and bucket, one of ``buckets``) and leaves those of all others.

    ``landed`` are all unfilled forecast rows with their bucket, ``load`` those that are new, and ``history`` the observations; ``targets`` names the folder of each mart. A gap may be filled
    from another day, so the table at ``known_path`` keeps the first and last known values of each date. They tell which other dates a load changes. Only the forecast rows of these and of
    the new dates are read and summarised again; the other marts follow from the stored summary. Returns for each mart the rows that may have changed, before and after, and the whole mart.
    """
    spark = touched.sparkSession
    numbers = [r[0] for r in touched.select(BUCKET).distinct().collect()]
    paths = [known_path, *[targets[name] for name in MARTS]]
    visible = dict(zip(paths, run_together(*[partial(visible_loads, spark, path) for path in paths])))

    def read(path: str, schema: StructType, written: dict[str, str | None] | None = None) -> DataFrame | None:
        """The touched slices as they were before this load, or as ``written`` by it."""
        return read_loads(spark, path, schema, {str(n) for n in numbers}, folders=visible[path] if written is None else written)

    def replace(rows: DataFrame, path: str, changed: DataFrame = touched, keys: Sequence[str] = ("station_code",), order_by: Sequence[str] = (),
                commit: bool = True) -> tuple[DataFrame, dict[str, str | None]]:
        """Writes the new rows of the ``changed`` keys to their place in the table. Returns the touched slices as read from there, and the folders written."""
        slices = {str(n): visible[path].get(str(n)) for n in numbers}
        folders = replace_rows(with_bucket(rows, buckets), changed, path, keys, BUCKET, order_by, commit, slices)
        written = read(path, rows.schema, folders)
        return spark.createDataFrame([], rows.schema) if written is None else written, folders

    def whole(path: str, written: dict[str, str | None], schema: StructType) -> DataFrame:
        table = read_loads(spark, path, schema, folders=visible[path] | written)
        return spark.createDataFrame([], schema) if table is None else table

    before = read(known_path, staging.known_values(load).schema)
    before = None if before is None else of_stations(before, touched)
    known, known_folders = replace(staging.known_values(load, before), known_path, commit=False)
    known = of_stations(known, touched)
    dates = stage_table(restated_dates(load, before, known), "restated-dates")
    first, last = dates.agg(F.min("date").cast("string"), F.max("date").cast("string")).first()
    restated = F.col("forecast_date").between(first, last)
    days = landed.where(F.col(BUCKET).isin(numbers) & restated).withColumn("date", iso_date("forecast_date"))
    fresh = marts.daily_summary(staging.fill_forecast_days(join_null_safe(days, dates, KEY, "left_semi").drop("date", BUCKET), known=known.where(restated)))
    kept = read(targets["daily_summary"], fresh.schema)
    summaries, folders = replace(fresh, targets["daily_summary"], dates, KEY, KEY)
    summary = of_stations(summaries, touched)
    versions = {"daily_summary": (None if kept is None else join_null_safe(kept, dates, KEY, "left_semi"), join_null_safe(summaries, dates, KEY, "left_semi"),
                                  whole(targets["daily_summary"], folders, fresh.schema))}

    def restate(name: str, mart: DataFrame) -> tuple[DataFrame | None, DataFrame, DataFrame]:
        old = read(targets[name], mart.schema)
        new, written = replace(mart, targets[name], order_by=KEY)
        return None if old is None else of_stations(old, touched), of_stations(new, touched), whole(targets[name], written, mart.schema)

    rest = {"daily_snapshot": marts.daily_snapshot(summary, of_stations(history, touched)), "daily_trends": marts.daily_trends(summary),
            "extreme_days": marts.extreme_days(summary)}
    versions |= dict(zip(rest, run_together(*[partial(restate, *mart) for mart in rest.items()])))
    # Last, so that a load repeated after a stop finds the same dates to restate.
    commit_loads(spark, known_path, known_folders)
    return versions


def restate_marts(spark: SparkSession, raw: DataFrame, store: str, load: str, buckets: int = 16) -> DataFrame:
    """Brings the marts below ``store`` up to date with newly landed extracts and returns what changed, one row per mart.

    Documents are parsed once, when they land. Of the stations they belong to, the days that they change are then summarised again from stored typed rows, and each mart is
    replaced at once; other stations are not read. The history, too, follows from all stored observations, so the marts do not depend on how extracts are split into
    loads. A load repeated under its name changes nothing. ``buckets`` is the number of parts the tables are kept in; it must not change later.
    """
    days = with_bucket(staging.forecast_days(raw), buckets)
    observed = with_bucket(staging.current_observations(raw, lineage=True).withColumn("load_day", utc_date("_loaded_at")), buckets)
    run_together(partial(write_load, days, f"{store}/forecast_days", load, partition_by=[BUCKET]),
                 partial(write_load, observed, f"{store}/observations", load, partition_by=[BUCKET]))
    observations, landed = (visible_loads(spark, f"{store}/{name}") for name in ("observations", "forecast_days"))
    seen, new = (read_loads(spark, f"{store}/observations", observed.schema, loads, folders=observations) for loads in (None, [load]))
    # Every extract has one observation, so these tell the stations without reading the documents again.
    touched = stage_table(new.select("station_code", BUCKET).distinct(), "touched-stations")
    history = marts.replayed_history(of_stations(seen, touched), "load_day")
    every, added = (read_loads(spark, f"{store}/forecast_days", days.schema, loads, folders=landed) for loads in (None, [load]))
    versions = refresh_stations(every, added, history, touched, {name: f"{store}/{name}" for name in MARTS}, f"{store}/known_values", buckets)

    def changes(name: str) -> DataFrame:
        before, after, table = versions[name]
        before = spark.createDataFrame([], after.schema) if before is None else before
        return count_changes(before, after).select(F.lit(name).alias("mart"), "inserted", "changed", "removed", F.lit(table.count()).cast("long").alias("stored"))

    return reduce(DataFrame.unionByName, run_together(*[partial(changes, name) for name in versions]))


def marts_restate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the extracts month by month into stored marts and reports what each load changed."""
    raw, store = scan_raw(spark, data_dir), new_work_path(spark, "restated_marts")
    months = [r[0] for r in raw.select(F.trunc(utc_date("_loaded_at"), "month").alias("m")).distinct().orderBy("m").collect()]
    reports = [spark.createDataFrame([], "load_month date, mart string, inserted long, changed long, removed long, stored long")]
    for month in months:
        start = dt.datetime(month.year, month.month, 1, tzinfo=dt.timezone.utc)
        end = (start + dt.timedelta(days=31)).replace(day=1)
        landed = raw.where((F.col("_loaded_at") >= F.lit(start)) & (F.col("_loaded_at") < F.lit(end)))
        changes = restate_marts(spark, landed, store, month.isoformat())
        reports.append(stage_table(changes.select(F.lit(month).alias("load_month"), "*"), "mart_changes"))
    return reduce(DataFrame.unionByName, reports)


# ---------------------------------------------------------------- appending

def _order_keys() -> dict[str, Column]:
    """For each rank of the extreme days, a value that is smaller for days that come first; NULL measures count as the highest."""
    def highest(c: str) -> Column:
        return F.struct(F.col(c).isNotNull(), -F.col(c), F.col("date"))

    return {"hottest_day": highest("avg_max_temp"),
            "coldest_day": F.struct(F.col("avg_min_temp").isNull(), F.col("avg_min_temp"), F.col("date")),
            "wettest_day": highest("avg_precipitation_prob"), "highest_uv_day": highest("max_uv_index")}


def appended_extremes(summary: DataFrame, batch: str, added: Column) -> DataFrame:
    """Extreme days that were never revised: each with its ranks among the days stored when its own ``batch`` was loaded.

    A batch only adds later dates, so a day can enter only with the batch that stores it, and does if it then comes first in some
    ranking. Those few days per station are then compared with the station's days up to that batch. ``added`` tells the days of which to return
    the extreme ones.
    """
    ranks = list(_order_keys())
    keyed = summary.select("*", *[k.alias(f"k_{r}") for r, k in _order_keys().items()])
    so_far = " OVER (PARTITION BY station_code ORDER BY `" + batch + "` RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    first = reduce(Column.__or__, [F.col(f"k_{r}") == F.col(f"best_{r}") for r in ranks])
    winners = keyed.select("*", *[F.expr(f"min(k_{r})" + so_far).alias(f"best_{r}") for r in ranks]).where(first & added)
    winners = winners.select("station_code", "date", F.col(batch).alias("entered"), *[F.col(f"k_{r}").alias(f"own_{r}") for r in ranks])
    stored = keyed.select("station_code", F.col(batch).alias("loaded"), *[f"k_{r}" for r in ranks])
    ranked = join_null_safe(winners, stored, ["station_code"]).where("loaded <= entered").groupBy(*KEY).agg(
        *[F.count_if(F.col(f"k_{r}") <= F.col(f"own_{r}")).cast("int").alias(r) for r in ranks])
    return join_null_safe(summary, ranked, KEY).select(*marts.EXTREME_COLUMNS, batch)


_SEEN = ["temperature", "humidity", "wind_speed", "sky_condition", "date_time"]


def append_marts(spark: SparkSession, raw: DataFrame, store: str, load: str, batch: str = "load_day") -> None:
    """Adds newly landed extracts to the history and the four marts below ``store``, never changing a stored day.

    The column ``batch`` of ``raw`` gives the order in which to apply the extracts; several batches in one call give the same tables as one call for each. A summary
    day shows the last observation known when it was added, and its trend looks back only to days of the same batch.

    Beside the marts each load stores one row per station with its newest extraction time, newest date and last known values, and the observations of dates that
    may still be added. So the next load reads these, its own extracts and the stored summary of its stations, but no older document and no history. ``load`` names must
    rise, like dates. A load that is repeated starts again from what was stored before it and changes nothing.
    """
    earlier = max((name for name in visible_loads(spark, f"{store}/stations") if name < load), default=None)
    stations, waiting, summaries = None, None, None
    if earlier is not None:
        stations, waiting = (read_loads(spark, f"{store}/{name}", loads=[earlier]) for name in ("stations", "waiting"))
        summaries = read_loads(spark, f"{store}/daily_summary", loads=lambda name: name < load)

    days = stage_table(staging.forecast_days(raw, carry=(batch,)), "forecast_days")
    cursor = None if stations is None else stations.select("station_code", F.col("newest_extract").alias("__stored"))
    observed = staging.current_observations(raw, lineage=True, carry=(batch,))
    history = stage_table(marts.history_rows(newer_than_cursor(observed, ["station_code"], "extracted_at", cursor, batch), carry=[batch]), "added_history")
    summary = stage_table(added_days(days, batch, stations), "added_summary")

    seen = history.select("station_code", F.to_date("date_time").alias("date"), F.col(batch).alias("known"), "extracted_at", *_SEEN)
    if waiting is not None:
        seen = seen.unionByName(waiting.withColumn("known", F.lit(None)), allowMissingColumns=True)
    shown = join_null_safe(seen, summary.select(*KEY, F.col(batch).alias("added")), KEY).where("known IS NULL OR known <= added")
    everything = summary.withColumn("is_new", F.lit(True))
    if summaries is not None:
        touched = join_null_safe(summaries, summary.select("station_code").distinct(), ["station_code"], "left_semi")
        everything = everything.unionByName(touched.withColumn("is_new", F.lit(False)))

    left_behind = batch_ends(days, batch).drop(batch).unionByName(
        history.select("station_code", F.col("extracted_at").alias("newest_extract")), allowMissingColumns=True)
    if stations is not None:
        left_behind = left_behind.unionByName(stations)
    state = stage_table(left_behind.groupBy("station_code").agg(*[F.max(c).alias(c) for c in left_behind.columns if c != "station_code"]), "station_state")
    open_dates = join_null_safe(seen.where("date IS NOT NULL"), state.select("station_code", "newest_date"), ["station_code"]).where(
        "newest_date IS NULL OR date > newest_date")

    write_load(history, f"{store}/observation_history", load, partition_by=[marts.HISTORY_MONTH])
    write_load(summary, f"{store}/daily_summary", load, order_by=KEY)
    write_load(marts.daily_snapshot(summary, shown.select(*marts.HISTORY_COLUMNS)), f"{store}/daily_snapshot", load, order_by=KEY)
    write_load(marts.daily_trends(summary, within=[batch]), f"{store}/daily_trends", load, order_by=KEY)
    write_load(appended_extremes(everything, batch, F.col("is_new")), f"{store}/extreme_days", load, order_by=KEY)
    write_load(pick_max(open_dates, KEY, ["extracted_at"], [*_SEEN, "extracted_at"]), f"{store}/waiting", load)
    write_load(state, f"{store}/stations", load)  # last: only now can the next load build on this one


def _append_by_quarter(spark: SparkSession, raw: DataFrame, store: str) -> None:
    """Appends extracts with a ``load_day`` in one call for each quarter, as if they had come load by load."""
    quarter = F.trunc("load_day", "quarter")
    for start in [r[0] for r in raw.select(quarter.alias("q")).distinct().orderBy("q").collect()]:
        append_marts(spark, raw.where(quarter == F.lit(start)), store, start.isoformat())


def marts_append_new_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the four marts fed once per UTC load day without revisions, and returns them side by side by station and date."""
    store = new_work_path(spark, "appended_marts")
    raw = scan_raw(spark, data_dir).withColumn("load_day", utc_date("_loaded_at"))
    _append_by_quarter(spark, raw, store)
    shown = {
        "daily_snapshot": ["current_temperature", "current_extracted_at"],
        "daily_trends": ["delta_max_temp", "delta_min_temp", "delta_precipitation_prob", "delta_uv_index"],
        "extreme_days": ["hottest_day", "coldest_day", "wettest_day", "highest_uv_day"],
    }
    out = read_loads(spark, f"{store}/daily_summary").select(*KEY, "last_updated", "avg_max_temp", "avg_min_temp", "avg_precipitation_prob", "max_uv_index",
                                                             "weather_conditions")
    for name, columns in shown.items():
        out = join_null_safe(out, read_loads(spark, f"{store}/{name}").select(*KEY, *columns), KEY, "left")
    return out


def load_calendar(landed: DataFrame, syncs: DataFrame) -> DataFrame:
    """For each ``day`` on which extracts ``landed`` or a load ran, the day of the load that takes what landed then (``load_day``).

    ``landed`` has a row per UTC ``day`` with its number of extracts. A load runs on each day on which a sync succeeded and takes all that landed until then; what landed after the last
    one has none. The calendar has one row a day, so its window is small.
    """
    ran = syncs.where("job_type = 'sync' AND status = 'succeeded' AND ended_at IS NOT NULL").select(utc_date("ended_at").alias("day"), F.lit(True).alias("ran")).distinct()
    onward = Window.partitionBy(F.lit(0)).orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    return landed.join(ran, "day", "full").select("day", F.coalesce("landed", F.lit(0)).alias("landed"), F.col("ran").isNotNull().alias("ran"),
                                                  F.min(F.when(F.col("ran"), F.col("day"))).over(onward).alias("load_day"))


def scheduled_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends the extracts to stored marts on the days with a successful sync, and reports day by day what was loaded and what had to wait."""
    store, raw = new_work_path(spark, "scheduled_marts"), scan_raw(spark, data_dir).withColumn("day", utc_date("_loaded_at"))
    calendar = stage_table(load_calendar(raw.groupBy("day").agg(F.count("*").alias("landed")), read_table(spark, data_dir, "sync_jobs")), "load_calendar")
    _append_by_quarter(spark, raw.join(calendar.where("load_day IS NOT NULL").select("day", "load_day"), "day").drop("day"), store)
    report = calendar.join(calendar.groupBy(F.col("load_day").alias("day")).agg(F.sum("landed").alias("taken")), "day", "left")
    for name, column in (("observation_history", "history_rows"), ("daily_summary", "summary_rows"), ("extreme_days", "extreme_rows")):
        table = read_loads(spark, f"{store}/{name}")
        if table is not None:
            report = report.join(table.groupBy(F.col("load_day").alias("day")).agg(F.count("*").alias(column)), "day", "left")
        else:
            report = report.withColumn(column, F.lit(0))
    so_far = Window.partitionBy(F.lit(0)).orderBy("day")
    none = F.lit(0).cast("long")
    return report.select("day", F.when(F.col("ran"), "loaded").otherwise("waiting").alias("status"), "landed", F.coalesce("taken", none).alias("taken"),
                         (F.sum("landed").over(so_far) - F.coalesce(F.sum("taken").over(so_far), none)).alias("pending"),
                         *[F.coalesce(c, none).alias(c) for c in ("history_rows", "summary_rows", "extreme_rows")])
