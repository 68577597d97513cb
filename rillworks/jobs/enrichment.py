"""Jobs that enrich person streams from the static `people` lookup table and keep it up to date."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillworks.feeds import AGE_EVENTS, AGES, SEX_EVENTS
from rillworks.functions.times import MINUTE, floor_divide
from rillworks.operators.frames import cached
from rillworks.operators.lookups import Lookup, lookup_join
from rillworks.operators.windows import (
    TimeWindow,
    aggregate_windows,
    rollup_pv_and_exact_uv,
    row_count,
)
from rillworks.persons import listed_sex, build_people_lookup
from rillworks.sources.inputs import LineStream, People
from rillworks.streaming import sinks
from rillworks.streaming.batches import foreach_batch
from rillworks.streaming.intake import ingest_feed, load
from rillworks.streaming.job import Job
from rillworks.streaming.tables import SEED_BATCH, LogTable, MergeTable, Result

_CURRENT_PEOPLE_SCHEMA = (
    "name string, sex string, ts1 timestamp_ltz, line_id bigint, listed boolean"
)
_WINDOWS_BY_SEX_SCHEMA = "window_start timestamp_ltz, sex string, pv bigint, uv bigint"


def enrich_ages(job: Job, lines: LineStream, people: People) -> Result:
    """Left join age records to `people` on name, appending one row per match or a null sex if none.

    If `people` is too large to broadcast, each batch spreads its hot keys across multiple tasks.
    """
    lookup = Lookup(build_people_lookup(people), stored=True)

    def enrich(ages: DataFrame) -> DataFrame:
        enriched = lookup.join(ages.drop("arrived_at"), ["name"])
        return enriched.select("line_id", "name", "age", "sex")

    return load(job, "ages", lines, AGES, enrich)


def find_unknown_names(job: Job, lines: LineStream, people: People) -> Result:
    """Track names missing from `people`, with their line counts and first and last arrival times.

    All names are aggregated and the anti join runs at read time, so names added to the lookup
    later drop out of the result.
    """

    def aggregate_by_name(df: DataFrame) -> DataFrame:
        return df.groupBy("name").agg(
            F.sum("line_count").alias("line_count"),
            F.min("first_arrived_at").alias("first_arrived_at"),
            F.max("last_arrived_at").alias("last_arrived_at"),
        )

    line_metrics = ingest_feed(job, lines, AGES).select(
        "name",
        F.lit(1).alias("line_count"),
        F.col("arrived_at").alias("first_arrived_at"),
        F.col("arrived_at").alias("last_arrived_at"),
    )
    known_names = build_people_lookup(people).select("name").distinct()
    names = sinks.write_batch_aggregates(
        job, "names", line_metrics, aggregate_by_name, aggregate_by_name
    )
    return names.view(lambda df: df.join(known_names, "name", "left_anti"))


def total_ages_by_sex(job: Job, lines: LineStream, people: People) -> Result:
    """Maintain the line count, exact distinct name count and mean age per sex and age decade.

    Lines are pre-aggregated by name before the lookup, so hot keys do not skew the join.
    """

    def sum_by_name(ages: DataFrame) -> DataFrame:
        sums = [
            F.sum(col_name).alias(col_name) for col_name in ("line_count", "age_sum")
        ]
        return ages.groupBy("name", "age_decade").agg(*sums)

    def aggregate_by_sex(name_totals: DataFrame) -> DataFrame:
        return (
            name_totals.join(listed_sex(people), "name", "left")
            .groupBy("sex", "age_decade")
            .agg(
                F.sum("line_count").alias("line_count"),
                row_count("distinct_names"),
                (F.sum("age_sum") / F.sum("line_count"))
                .cast("double")
                .alias("mean_age"),
            )
        )

    line_metrics = ingest_feed(job, lines, AGES).select(
        "name",
        floor_divide(F.col("age"), 10).cast("int").alias("age_decade"),
        F.lit(1).alias("line_count"),
        F.col("age").cast("double").alias("age_sum"),
    )
    return sinks.write_batch_aggregates(
        job, "names", line_metrics, sum_by_name, sum_by_name
    ).view(aggregate_by_sex)


def count_closed_windows_by_sex(
    job: Job,
    lines: LineStream,
    people: People,
    *,
    window: timedelta = 2 * MINUTE,
    delay: timedelta = MINUTE,
) -> Result:
    """Append counts of age events (`pv`) and exact distinct names (`uv`) per closed window and sex.

    Events are pre-aggregated by name, so each name is looked up only once per window.
    """
    windows_table = job.table(LogTable, "windows", _WINDOWS_BY_SEX_SCHEMA)
    sex_lookup = job.cache(listed_sex(people))

    def write_rollup(batch_id: int, name_counts: DataFrame) -> None:
        enriched = name_counts.join(sex_lookup, "name", "left")
        windows_table.write(
            rollup_pv_and_exact_uv(enriched, ["window_start", "sex"], "name"), batch_id
        )

    events = ingest_feed(job, lines, AGE_EVENTS, delay)
    counts = aggregate_windows(
        events, TimeWindow("ts2", window), row_count("pv"), by=["name"]
    )
    foreach_batch(job, "windows", write_rollup, counts.drop("window_end"))
    return windows_table


def _get_latest_per_name(statements: DataFrame) -> DataFrame:
    """Return the latest record per name. Seed rows have no timestamp, so events override them."""
    latest = F.max(F.struct("ts1", "line_id", "sex")).alias("latest")
    merged = statements.groupBy("name").agg(latest, F.bool_or("listed").alias("listed"))
    return merged.select("name", "latest.*", "listed")


def _init_people_table(job: Job, people: DataFrame) -> MergeTable:
    """Declare the job's own copy of the lookup table and seed it on the first run."""
    table = job.table(
        MergeTable, "people", _CURRENT_PEOPLE_SCHEMA, _get_latest_per_name
    )
    seed_columns = {"ts1": F.lit(None), "line_id": F.lit(None), "listed": F.lit(True)}
    table.write(listed_sex(people).withColumns(seed_columns), SEED_BATCH)
    return table


def _get_latest_events(sex_events: DataFrame) -> DataFrame:
    return _get_latest_per_name(sex_events.withColumn("listed", F.lit(False)))


def upsert_people(job: Job, lines: LineStream, people: People) -> Result:
    """Upsert sex events into a copy of `people`, keeping the latest row per name."""
    people_table = _init_people_table(job, people)
    events = ingest_feed(job, lines, SEX_EVENTS).drop("arrived_at")
    sinks.write_to_table(job, people_table, events, _get_latest_events)

    outcome = (
        F.when(F.col("ts1").isNull(), "unchanged")
        .when(F.col("listed"), "updated")
        .otherwise("inserted")
    )
    return people_table.view(
        lambda df: df.select(
            F.col("name").alias("person_name"),
            "sex",
            F.col("ts1").alias("updated_ts"),
            outcome.alias("outcome"),
        )
    )


def enrich_ages_from_live_lookup(
    job: Job, age_lines: LineStream, sex_lines: LineStream, people: People
) -> Result:
    """Append each age with the sex as of the start of its batch; sex events update the lookup."""
    people_table = _init_people_table(job, people)
    enriched_table = job.table(
        LogTable,
        "ages",
        "line_id bigint, name string, age int, sex string, sex_source string",
    )
    source = F.when(F.col("ts1").isNotNull(), "event").when(
        F.col("sex").isNotNull(), "people"
    )

    def process_batch(batch_id: int, ages: DataFrame, sex_events: DataFrame) -> None:
        matched_people = people_table.read_matching(
            ages.select("name").distinct(), before=batch_id
        )
        with cached(
            matched_people.select("name", "sex", source.alias("sex_source"))
        ) as sex_lookup:
            enriched = lookup_join(ages, sex_lookup, ["name"])
            enriched_table.write(enriched.fillna("none", ["sex_source"]), batch_id)
        people_table.write(_get_latest_events(sex_events), batch_id)

    streams = ingest_feed(job, age_lines, AGES), ingest_feed(job, sex_lines, SEX_EVENTS)
    foreach_batch(
        job, "ages", process_batch, *(stream.drop("arrived_at") for stream in streams)
    )
    return enriched_table
