"""Stream-stream joins that accept arbitrarily late events.

Without a watermark nothing can be evicted, so past events are stored in tables instead of stream
state. Each batch is joined with the history of the hours it affects, and hot keys are detected
per batch.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rillworks.feeds import AGE_EVENTS, SEX_EVENTS
from rillworks.functions.times import HOUR
from rillworks.operators.frames import empty_dataframe, unchanged, union_all
from rillworks.operators.interval_joins import IncrementalJoin, IntervalJoin, JoinSide
from rillworks.operators.lookups import Lookup
from rillworks.operators.matches import prefilter_by_time, with_matches
from rillworks.operators.ranking import latest_per_key
from rillworks.persons import (
    MATCH_INTERVAL,
    PAIRS_SCHEMA,
    build_age_join_side,
    find_hot_names,
    listed_sex,
    build_people_lookup,
    build_sex_join_side,
)
from rillworks.sources.inputs import EventStream, LineStream, People
from rillworks.streaming.batches import foreach_uncached_batch
from rillworks.streaming.intake import ingest_feed
from rillworks.streaming.job import Job
from rillworks.streaming.past_events import EventHistory
from rillworks.streaming.tables import LogTable, MergeTable, Result, Transform

_CONFLICTS_SCHEMA = (
    "sex_line_id bigint, age_line_id bigint, name string, age int, "
    "stated_sex string, listed_sex string"
)
_FIRST_MATCHES_SCHEMA = (
    "sex_line_id bigint, name string, ts1 timestamp_ltz, "
    "age_line_id bigint, age int, ts2 timestamp_ltz, partners bigint"
)


def _foreach_stored_batch(
    job: Job,
    name: str,
    join: IntervalJoin,
    handler: Callable[
        [int, IntervalJoin, Callable[[JoinSide, JoinSide], DataFrame]], None
    ],
    left_transform: Transform = unchanged,
) -> None:
    """Store each batch's events once, then call `handler(batch_id, batch_join, read_history)`.

    `batch_join` joins the batch's own stored events. `read_history(side, other_side)` returns the
    events of `side` from earlier batches that are close in time to those of `other_side`.
    `left_transform` is applied to the left rows before they are stored.
    """
    stream = union_all([join.left.rows, join.right.rows])

    def prepare_sides(batch: DataFrame) -> list[DataFrame]:
        return [left_transform(join.left.share_of(batch)), join.right.share_of(batch)]

    empty_sides = prepare_sides(empty_dataframe(job.spark, stream.schema))
    left = JoinSide(empty_sides[0], join.left.time)
    right = JoinSide(empty_sides[1], join.right.time)
    event_time = F.coalesce(left.time, right.time)
    history = EventHistory(
        job.checkpoint / "past_events", union_all(empty_sides), event_time
    )

    def process_batch(batch_id: int, batch: DataFrame) -> None:
        def read_history(side: JoinSide, other_side: JoinSide) -> DataFrame:
            return side.share_of(
                history.around(other_side.rows, other_side.time, join.within, batch_id)
            )

        stored = history.add(
            batch if left_transform is unchanged else union_all(prepare_sides(batch)),
            batch_id,
        )
        sides = (replace(side, rows=side.share_of(stored)) for side in (left, right))
        handler(batch_id, IntervalJoin(*sides, join.key, join.within), read_history)

    foreach_uncached_batch(job, name, process_batch, stream)


def _append_pairs(
    job: Job,
    name: str,
    join: IntervalJoin,
    schema: StructType | str,
    left_transform: Transform = unchanged,
) -> Result:
    """Append each joined pair once, in the batch in which the second of its rows arrives."""
    table = job.table(LogTable, name, schema)

    def write_pairs(
        batch_id: int, batch_join: IntervalJoin, read_history: Callable
    ) -> None:
        incremental_join = IncrementalJoin(
            batch_join,
            read_history(batch_join.left, batch_join.right),
            read_history(batch_join.right, batch_join.left),
        )
        table.write(incremental_join.new_pairs(), batch_id)

    _foreach_stored_batch(job, name, join, write_pairs, left_transform)
    return table


def pair_person_events_however_late(
    job: Job,
    sex_lines: LineStream,
    age_lines: LineStream,
    *,
    within: timedelta = MATCH_INTERVAL,
) -> Result:
    """Append every matching pair of sex and age events, regardless of how late either arrives."""
    sex_side = build_sex_join_side(ingest_feed(job, sex_lines, SEX_EVENTS))
    age_side = build_age_join_side(ingest_feed(job, age_lines, AGE_EVENTS))
    return _append_pairs(
        job, "pairs", IntervalJoin(sex_side, age_side, "name", within), PAIRS_SCHEMA
    )


def flag_sex_conflicts(
    job: Job,
    sex_lines: LineStream,
    age_lines: LineStream,
    people: People,
    *,
    within: timedelta = MATCH_INTERVAL,
) -> Result:
    """Append the pairs whose stated sex matches none of the values in `people` for that name.

    The lookup is applied first, so only the few conflicting sex events are stored and joined.
    """
    people_lookup = Lookup(
        job.cache(build_people_lookup(people).distinct()), stored=True
    )
    min_sex_by_name = listed_sex(people).dropna().withColumnRenamed("sex", "listed_sex")
    listed_sex_lookup = Lookup(job.cache(min_sex_by_name), stored=True)

    def find_conflicts(sex_events: DataFrame) -> DataFrame:
        unmatched = people_lookup.join(sex_events, ["name", "sex"], "left_anti")
        return listed_sex_lookup.join(unmatched, ["name"], "inner").withColumnRenamed(
            "sex", "stated_sex"
        )

    sex_side = build_sex_join_side(ingest_feed(job, sex_lines, SEX_EVENTS))
    join = IntervalJoin(
        sex_side,
        build_age_join_side(ingest_feed(job, age_lines, AGE_EVENTS)),
        "name",
        within,
    )
    return _append_pairs(job, "conflicts", join, _CONFLICTS_SCHEMA, find_conflicts)


def pair_clicks_with_purchases(
    job: Job, events: EventStream, *, within: timedelta = 6 * HOUR
) -> Result:
    """Append each click paired with every purchase by the same user up to `within` later.

    Events may arrive arbitrarily late.
    """

    def build_join_side(event_type: str) -> JoinSide:
        filtered = events.where(F.col("event_type") == event_type).dropna(
            subset=["user_id", "ts"]
        )
        df = filtered.select("user_id", "event_id", "ts")
        return JoinSide(
            df.toDF("user_id", f"{event_type}_id", f"{event_type}_ts"),
            f"{event_type}_ts",
        )

    join = IntervalJoin(
        build_join_side("click"), build_join_side("purchase"), "user_id", within
    )
    return _append_pairs(job, "pairs", join, join.schema)


def keep_first_answers(
    job: Job,
    sex_lines: LineStream,
    age_lines: LineStream,
    *,
    within: timedelta = MATCH_INTERVAL,
) -> Result:
    """Maintain each sex event's earliest matching age event and match count, including late data.

    Pairs are never materialised. Each batch recomputes only the sex events that are new or close
    in time to a new age event.
    """
    sex_side = build_sex_join_side(ingest_feed(job, sex_lines, SEX_EVENTS).drop("sex"))
    age_side = build_age_join_side(ingest_feed(job, age_lines, AGE_EVENTS))
    first_matches = job.table(
        MergeTable, "answers", _FIRST_MATCHES_SCHEMA, _get_most_matched_versions
    )

    def update_matches(
        batch_id: int, batch_join: IntervalJoin, read_history: Callable
    ) -> None:
        new_sexes = batch_join.left.rows
        new_ages = batch_join.right.rows
        old_sexes = read_history(batch_join.left, batch_join.right)
        affected = new_sexes.unionByName(
            prefilter_by_time(old_sexes, "ts1", new_ages, "ts2", ["name"], within)
        )
        old_ages = read_history(batch_join.right, JoinSide(affected, "ts1"))
        candidates = new_ages.unionByName(
            prefilter_by_time(old_ages, "ts2", affected, "ts1", ["name"], within)
        )

        hot_keys = find_hot_names(new_sexes, new_ages, old_sexes, old_ages)
        match_struct = F.struct("ts2", "age_line_id", "age")
        matches = with_matches(
            affected,
            "ts1",
            candidates,
            "ts2",
            ["name"],
            within,
            hot=hot_keys,
            first=match_struct,
        )
        first_matches.write(
            matches.where(F.col("partners") > 0).select("*", "first_partner.*"),
            batch_id,
        )

    _foreach_stored_batch(
        job, "answers", IntervalJoin(sex_side, age_side, "name", within), update_matches
    )
    return first_matches


def _get_most_matched_versions(versions: DataFrame) -> DataFrame:
    # Matches are only ever added, so the version with the highest count includes all of them.
    return latest_per_key(versions, ["sex_line_id"], ["partners"])
