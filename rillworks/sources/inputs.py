"""Input types for jobs and reports, and helpers to open an input from its address."""

from dataclasses import dataclass
from typing import Annotated
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession

from rillworks.sources import lines, schemas
from rillworks.sources.kafka import Subscription, stream_kafka
from rillworks.sources.parquet import read_parquet, stream_parquet

ADDRESS_HELP = """an ADDRESS is one of:
  PATH                                     Parquet, one file or a folder
  text:PATH                                a folder of UTF-8 text files, as lines
  socket://HOST:PORT                       a TCP socket, as a stream of lines
  kafka://BROKERS/TOPICS?OPTION&OPTION     topics, as a stream of records or of lines; the options
                                           are group=NAME, start=earliest and per_batch=RECORDS
"""


@dataclass(frozen=True)
class InputKind:
    """An input's schema, whether it is streaming or batch, and whether it must be file-based."""

    schema: str
    streaming: bool = False
    stored: bool = False


LineStream = Annotated[DataFrame, InputKind(schemas.LINES, streaming=True)]
RecordStream = Annotated[DataFrame, InputKind(schemas.RECORDS, streaming=True)]
StoredRecordStream = Annotated[
    DataFrame, InputKind(schemas.RECORDS, streaming=True, stored=True)
]
EventStream = Annotated[DataFrame, InputKind(schemas.EVENTS, streaming=True)]

Lines = Annotated[DataFrame, InputKind(schemas.LINES)]
Records = Annotated[DataFrame, InputKind(schemas.RECORDS)]
Commits = Annotated[DataFrame, InputKind(schemas.COMMITS)]
People = Annotated[DataFrame, InputKind(schemas.PEOPLE)]
Bookings = Annotated[DataFrame, InputKind(schemas.BOOKINGS)]


def is_replayable(address: str) -> bool:
    return not address.startswith("socket://")


def parse_subscription(address: str) -> Subscription:
    """Parse `kafka://BROKERS/TOPICS` (both comma-separated) and any query string options."""
    parts = urlsplit(address)
    options = dict(parse_qsl(parts.query))
    if unknown := options.keys() - {"group", "start", "per_batch"}:
        raise ValueError(f"{address}: unknown option {min(unknown)!r}")
    per_batch = int(options.pop("per_batch", 0)) or None
    return Subscription(
        parts.netloc, parts.path.lstrip("/"), per_batch=per_batch, **options
    )


def open_input(
    spark: SparkSession,
    address: str,
    kind: InputKind,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Open an address as the given kind of input. `files_per_batch` rate-limits file streams."""
    scheme, _, rest = address.partition(":")
    match scheme, kind.schema, kind.streaming:
        case "kafka", schemas.RECORDS, True if not kind.stored:
            return stream_kafka(spark, parse_subscription(address))
        case "kafka", schemas.LINES, True:
            return lines.records_to_lines(
                stream_kafka(spark, parse_subscription(address))
            )
        case "socket", schemas.LINES, True:
            host, _, port = rest.removeprefix("//").rpartition(":")
            return lines.stream_socket(spark, host, int(port))
        case "text", schemas.LINES, True:
            return lines.stream_text_folder(spark, rest, files_per_batch)
        case "text", schemas.LINES, False:
            return lines.read_text_folder(spark, rest)
        case "kafka" | "socket" | "text", _, _:
            raise ValueError(f"{address}: a {scheme} source cannot supply this input")
    if kind.streaming:
        return stream_parquet(spark, address, kind.schema, files_per_batch)
    return read_parquet(spark, address, kind.schema)
