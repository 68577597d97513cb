import re
import shlex
import signal
import time
from argparse import ArgumentTypeError
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest

from rillworks import UnsoundJobError
from rillworks.catalog import JOBS, PLANS, REPORTS
from rillworks.cli import main
from rillworks.cli.commands import build_parser
from rillworks.cli.options import duration
from tests.support.feeding import DAY, collect_sorted_rows


@pytest.fixture
def command(spark, capsys):
    """Provide a function that runs a CLI command and returns its printed rows as lists of cells."""

    def run(command_line: str, *extra_args) -> list[list[str]]:
        main([*command_line.split(), *map(str, extra_args)], spark)
        table_rows = [
            row for row in capsys.readouterr().out.splitlines() if row.startswith("|")
        ]
        return [
            [cell.strip() for cell in row.split("|")[1:-1]] for row in table_rows[1:]
        ]

    return run


def test_every_command_help_includes_docstring_summary(capsys):
    parser = build_parser()
    for subcommand, functions in {
        "job": JOBS,
        "report": REPORTS,
        "plan": PLANS,
    }.items():
        for name, function in functions.items():
            with pytest.raises(SystemExit, match="0"):
                parser.parse_args([subcommand, name.replace("_", "-"), "--help"])
            assert function.__doc__.splitlines()[0] in capsys.readouterr().out


def test_readme_commands_are_valid():
    readme = (
        (Path(__file__).parents[1] / "README.md").read_text("utf-8").replace("\\\n", "")
    )
    examples = re.findall(r"(?:^rillworks|__main__\.py) (.+)", readme, re.MULTILINE)
    parser = build_parser()
    assert examples and all(
        parser.parse_args(shlex.split(example)) for example in examples
    )


@pytest.mark.parametrize("text", ["60s", "1m", "1 minute", "1 minutes", "60 seconds"])
def test_duration_parses_supported_formats(text):
    assert duration(text) == timedelta(minutes=1)


@pytest.mark.parametrize("text", ["60", "-1m", "1 month", "5ms"])
def test_duration_rejects_invalid_formats(text):
    with pytest.raises(ArgumentTypeError):
        duration(text)


def test_job_can_drain_resume_and_show_output_without_running(command, inbox, tmp_path):
    command_line = (
        f"job count-words --lines text:{inbox.folder} --output {tmp_path}/output --show"
    )
    inbox.send("tea tea")
    assert command(command_line, "--drain") == [["tea", "2"]]
    inbox.send("tea")
    assert command(command_line, "--no-run") == [["tea", "2"]]
    assert command(command_line, "--drain") == [["tea", "3"]]


def test_job_applies_options_and_exports_result(spark, command, inbox, tmp_path):
    inbox.send(f"{DAY} 10:00:00,tea", f"{DAY} 10:04:00,jam").send(f"{DAY} 10:05:10,tea")
    command(
        f"job append-closed-window-views --lines text:{inbox.folder} --window 5m --delay 10s "
        f"--output {tmp_path}/output --checkpoint {tmp_path}/progress --export {tmp_path}/export "
        "--files-per-batch 1 --lifecycle-log --drain"
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/export")) == [
        ("10:00:00", "10:05:00", 2, 2)
    ]
    log_df = spark.read.json(f"{tmp_path}/output/lifecycle").where(
        "query_name LIKE '%.windows'"
    )
    assert collect_sorted_rows(log_df.where("input_rows > 0"), "input_rows") == [
        (1,),
        (2,),
    ]


@pytest.mark.parametrize("request_to_stop", [signal.SIGINT, signal.SIGTERM])
def test_streaming_job_runs_until_stop_signal(
    spark, command, inbox, tmp_path, request_to_stop
):
    def send_lines_and_stop():
        deadline = time.monotonic() + 60
        while not spark.streams.active and time.monotonic() < deadline:
            time.sleep(0.05)
        [query] = spark.streams.active
        try:
            for text in ("first", "second"):
                inbox.send(text)
                query.processAllAvailable()
        finally:
            signal.raise_signal(request_to_stop)

    with ThreadPoolExecutor(1) as pool:
        pool.submit(send_lines_and_stop)
        rows = command(
            f"job land-lines --lines text:{inbox.folder} --output {tmp_path}/out --show"
        )
    assert (
        sorted(row[-1] for row in rows) == ["first", "second"]
        and not spark.streams.active
    )


def test_check_flag_validates_job_without_reading_or_writing(command, tmp_path):
    command_line = f"job run-sql --feeds visit_lines={tmp_path}/absent --output {tmp_path}/out --check"
    statement_args = (
        "--statement",
        "SELECT uid, count(*) AS pv FROM visit_lines GROUP BY uid",
    )
    command(command_line, *statement_args, "--mode", "update")
    with pytest.raises(UnsoundJobError, match="without watermark"):
        command(command_line, *statement_args)
    assert not list(tmp_path.iterdir())


def test_unknown_feed_error_lists_valid_feeds(command, inbox):
    with pytest.raises(ValueError, match="'visits'.*visit_lines"):
        command(f"report gate-batches --feeds visits=text:{inbox.folder}")


def test_job_accepts_named_feeds(command, inbox, other_inbox, tmp_path):
    inbox.send("ada,30", "ada,old")
    other_inbox.send("u1,tea")
    feeds = f"age_lines=text:{inbox.folder} visit_lines=text:{other_inbox.folder}"
    rows = command(
        f"job quarantine-feeds --feeds {feeds} --output {tmp_path}/out --drain --show"
    )
    assert sorted(row[-1] for row in rows) == ["bad_age", "field_count"]


def test_increment_list_adds_one_to_each_value(command):
    rows = command("report increment-list --values -1 2147483647")
    assert rows == [["-1", "0"], ["2147483647", "2147483648"]]


def test_plan_reads_from_data_dir(command, odd_data):
    assert len(command("plan watermark-delay-sweep --data-dir", odd_data)) == 7
