"""Reprocessing of lines quarantined by the `load_feeds` job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillworks.feeds import format_of, with_loose_time
from rillworks.locations import Location
from rillworks.operators.frames import union_all
from rillworks.operators.parsing import LineFormat, validate_lines, parse_valid_lines
from rillworks.streaming.intake import get_quarantine_table
from rillworks.streaming.tables import SEED_BATCH, LogTable


def replay_quarantine(
    spark: SparkSession, *, output: str, feeds: Sequence[str]
) -> DataFrame:
    """Reparse quarantined lines with lenient timestamps and move valid ones to their feed's table.

    `output` is the output directory of a stopped `load_feeds` job. The source feeds are not
    reread. The result lists every line that was in quarantine, with its timestamp if `recovered`.
    Replays are idempotent: a rerun completes an interrupted replay and never moves a line twice.
    """
    return union_all(
        [
            _replay_quarantined_lines(Location(spark, output), format_of(feed))
            for feed in feeds
        ]
    )


def _replay_quarantined_lines(output: Location, line_format: LineFormat) -> DataFrame:
    quarantine = get_quarantine_table(output, line_format)
    lenient_format = with_loose_time(line_format)
    quarantined_df = quarantine.read().drop("reason")
    recovered_df = parse_valid_lines(quarantined_df.drop("feed"), lenient_format)
    feed_table = LogTable(output / line_format.feed, recovered_df.schema)

    def get_malformed_lines(lines: DataFrame) -> DataFrame:
        return validate_lines(lines.drop("reason"), lenient_format).dropna(
            subset=["reason"]
        )

    # Recovered lines are written with batch IDs below the stream's, so the two never collide.
    for last_batch_id in quarantine.batch_ids()[-1:]:
        already_recovered = feed_table.read(before=SEED_BATCH)
        feed_table.write(
            recovered_df.join(already_recovered, "line_id", "left_anti"),
            SEED_BATCH - 1 - last_batch_id,
        )
        quarantine.rewrite(get_malformed_lines)

    timestamps = feed_table.read(before=SEED_BATCH).select(
        "line_id", F.col(line_format.time).alias("ts")
    )
    is_recovered = F.col("ts").isNotNull().alias("recovered")
    return quarantined_df.join(timestamps, "line_id", "left").select(
        "feed", "line_id", "line", is_recovered, "ts"
    )
