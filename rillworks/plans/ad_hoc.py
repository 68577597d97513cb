"""Ad hoc SQL queries over the feeds."""

from pyspark.sql import DataFrame, SparkSession

from rillworks.functions.times import MINUTE
from rillworks.jobs.ad_hoc import join_in_sql, run_sql
from rillworks.plans.joins import PERSON_EVENT_TABLES
from rillworks.plans.workspace import run_hourly
from rillworks.streaming.job import Job, Malformed
from rillworks.streaming.tables import Result

_AGE_RANGE_SQL = """
    SELECT window.start AS window_start, window.end AS window_end,
        count(*) AS events, min(age) AS least_age, max(age) AS greatest_age
    FROM age_event_lines
    GROUP BY window(ts2, '5 minutes')
"""

# Also joining on a ten-minute bucket splits hot names across tasks and reduces comparisons per row.
_PAIRS_SQL = """
    WITH sexes AS (SELECT *, floor(unix_seconds(ts1) / 600) AS slot FROM name_sex_tab),
    ages AS (
        SELECT *, floor(unix_seconds(ts2) / 600) - slots_back AS slot
        FROM name_age_tab LATERAL VIEW explode(array(0, 1)) AS slots_back
    )
    SELECT sexes.name AS name1, sex, ts1, ages.name AS name2, age, ts2
    FROM sexes JOIN ages ON sexes.name = ages.name AND sexes.slot = ages.slot
        AND ts2 >= ts1 AND ts2 <= ts1 + INTERVAL 10 MINUTES
"""


def closed_window_age_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age event count and min/max age per closed five-minute window.

    A SQL query's watermark starts at the Unix epoch, so pre-1970 lines are quarantined.
    """

    def query_age_range(job: Job, lines: DataFrame) -> Result:
        return run_sql(
            job, {"age_event_lines": lines}, statement=_AGE_RANGE_SQL, delay=MINUTE
        )

    return run_hourly(
        spark,
        data_dir,
        query_age_range,
        "age_event_lines",
        malformed=Malformed.QUARANTINE,
    )


def sql_stream_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join on-time sex and age events using a SQL query over two views."""

    def join_events(job: Job, *lines: DataFrame) -> Result:
        feeds = dict(zip(PERSON_EVENT_TABLES, lines))
        views = ["name_sex_tab", "name_age_tab"]
        return join_in_sql(job, feeds, statement=_PAIRS_SQL, views=views)

    return run_hourly(
        spark,
        data_dir,
        join_events,
        *PERSON_EVENT_TABLES,
        malformed=Malformed.QUARANTINE
    )
