"""The `swipelake` CLI: run the pipeline, publish payments, inspect a layer, or run a job."""

import inspect
import logging
import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import SparkSession

from swipelake.folders import Folder
from swipelake.operators.windows import CARD_MINUTE_WINDOWS, Windows
from swipelake.plans.catalog import JOBS, find_job, describe_job
from swipelake.plans.maintenance.files import compact_by_day
from swipelake.schemas import PAYMENT
from swipelake.session import build_session
from swipelake.sinks.sizing import FILE_BYTES
from swipelake.sinks.topics import PARTITIONS, Publisher
from swipelake.sources.files import read_files, stream_files
from swipelake.sources.topics import (
    DEFAULT_SERVERS,
    DEFAULT_TOPIC,
    LATEST,
    Subscription,
)
from swipelake.streaming.pipeline import (
    KEEP_BATCHES,
    LAYERS,
    TRIGGER,
    Pipeline,
    PipelineSettings,
)
from swipelake.streaming.progress import log_progress
from swipelake.streaming.queries import Query, run

DEFAULT_OUTPUT = "/opt/spark-output/parquet"

_BOOLEAN_VALUES = {"1": True, "true": True, "0": False, "false": False}


def _switch(text: str) -> bool:
    if text.lower() not in _BOOLEAN_VALUES:
        raise ArgumentTypeError(
            f"expected one of {', '.join(_BOOLEAN_VALUES)}, not {text!r}"
        )
    return _BOOLEAN_VALUES[text.lower()]


def _count(text: str) -> int | None:
    return None if text == "all" else int(text)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _megabytes(text: str) -> int:
    if int(text) < 1:
        raise ArgumentTypeError("expected at least 1")
    return int(text) << 20


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected NAME=VALUE")
    return key, value


_BOOLEAN_FLAG_KWARGS = {"type": _switch, "nargs": "?", "const": True, "metavar": "BOOL"}

# Options configurable through the environment: flag -> (env var, description, default, argparse kwargs).
_SETTINGS = {
    "--servers": ("KAFKA_BOOTSTRAP_SERVERS", "the broker", DEFAULT_SERVERS, {}),
    "--topic": ("KAFKA_TOPIC", "the topic's name", DEFAULT_TOPIC, {}),
    "--start": ("STARTING_OFFSETS", "earliest, latest or offsets as JSON", LATEST, {}),
    "--fail-on-data-loss": (
        "FAIL_ON_DATA_LOSS",
        "fail if records have expired",
        False,
        _BOOLEAN_FLAG_KWARGS,
    ),
    "--cap": (
        "MAX_OFFSETS_PER_TRIGGER",
        "the most records in a batch",
        None,
        {"type": int},
    ),
    "--trigger": ("TRIGGER_INTERVAL", "the time between batches", TRIGGER, {}),
    "--output": ("OUTPUT_PATH", "the folder of the layers", DEFAULT_OUTPUT, {}),
    "--checkpoints": (
        "SPARK_CHECKPOINT_DIR",
        "where progress is kept, if not in OUTPUT/_chk",
        None,
        {},
    ),
    "--keep": (
        "MAX_FILES_PER_SINK",
        "batches kept per layer, or 'all'",
        KEEP_BATCHES,
        {"type": _count},
    ),
    "--preview": (
        "SHOW_PREVIEWS",
        "print some payments of each batch",
        False,
        _BOOLEAN_FLAG_KWARGS,
    ),
    "--shuffle-partitions": (
        "SPARK_SQL_SHUFFLE_PARTITIONS",
        "tasks after a shuffle",
        None,
        {"type": int},
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, exiting with a usage message if the settings are invalid."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("swipelake").setLevel(logging.INFO)
    parser = build_parser(os.environ)
    arguments = parser.parse_args(argv)
    try:
        arguments.command(arguments)
    except (ValueError, FileExistsError) as error:
        parser.error(str(error))


def build_parser(env: Mapping[str, str]) -> ArgumentParser:
    """Build the argument parser, using variables in `env` as defaults for omitted options."""
    parser = ArgumentParser(
        "swipelake", description="Land, repair and analyse streams of card payments."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_settings(target_parser: ArgumentParser, *flags: str) -> None:
        for flag in flags:
            env_var, description, default, kwargs = _SETTINGS[flag]
            help_text = f"{description} [${env_var}, {default}]"
            target_parser.add_argument(
                flag, default=env.get(env_var) or default, help=help_text, **kwargs
            )

    def add_command(
        name: str, handler: Callable[[Namespace], None], *flags: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        add_settings(subparser, *flags)
        return subparser

    add_settings(parser, "--shuffle-partitions")
    broker_kwargs = {
        "type": _pair,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    gold_keys_kwargs = {
        "nargs": "*",
        "default": CARD_MINUTE_WINDOWS.keys,
        "metavar": "FIELD",
    }
    seconds_kwargs = {"type": _seconds, "metavar": "SECONDS"}
    file_size_kwargs = {
        "type": _megabytes,
        "default": FILE_BYTES,
        "dest": "file_bytes",
        "metavar": "MB",
    }

    ingest = add_command(
        "ingest",
        _ingest,
        "--servers",
        "--topic",
        "--start",
        "--fail-on-data-loss",
        "--cap",
    )
    add_settings(
        ingest, "--trigger", "--output", "--checkpoints", "--keep", "--preview"
    )
    ingest.add_argument(
        "--broker-option",
        help="a further option of Spark's Kafka source",
        **broker_kwargs,
    )
    ingest.add_argument(
        "--folder", help="read this folder of Parquet records instead of a broker"
    )
    ingest.add_argument(
        "--once", action="store_true", help="work off what is waiting, then stop"
    )
    ingest.add_argument(
        "--layers",
        nargs="+",
        choices=LAYERS,
        default=LAYERS,
        help="write only these layers",
    )
    ingest.add_argument(
        "--file-size",
        help="about the most data in a file, before compression",
        **file_size_kwargs,
    )
    ingest.add_argument("--gold-keys", help="what gold groups by", **gold_keys_kwargs)
    ingest.add_argument(
        "--window",
        default=CARD_MINUTE_WINDOWS.length,
        help="the length of gold's windows",
        **seconds_kwargs,
    )
    ingest.add_argument(
        "--lateness",
        default=CARD_MINUTE_WINDOWS.lateness,
        help="how long a window stays open",
        **seconds_kwargs,
    )

    publish = add_command("publish", _publish, "--servers", "--topic", "--trigger")
    publish.add_argument(
        "payments", help="a Parquet file or folder with the 13 payment fields"
    )
    publish.add_argument(
        "--broker-option",
        help="a further option of Spark's Kafka sink",
        **broker_kwargs,
    )
    publish.add_argument(
        "--folder", help="write to this folder of Parquet records instead of a broker"
    )
    publish.add_argument(
        "--partitions",
        type=int,
        default=PARTITIONS,
        help="how many partitions a folder has",
    )
    publish.add_argument(
        "--follow",
        metavar="CHECKPOINT",
        help="go on publishing new files, noting progress here",
    )

    show = add_command("show", _show, "--output")
    show.add_argument("layer", choices=LAYERS)
    show.add_argument(
        "--gold-keys", help="what gold was grouped by", **gold_keys_kwargs
    )
    show.add_argument("--rows", type=int, default=20, help="how many rows to print")

    compact = add_command("compact", _compact, "--output")
    compact.add_argument(
        "target", help="the folder that gets the rewritten layer, as its next version"
    )
    compact.add_argument(
        "--file-size", help="about how large the new files are", **file_size_kwargs
    )

    replay = add_command("replay", _replay, "--output", "--checkpoints")
    replay.add_argument("--gold-keys", help="what gold groups by", **gold_keys_kwargs)
    replay.add_argument(
        "--window",
        default=CARD_MINUTE_WINDOWS.length,
        help="the length of gold's windows",
        **seconds_kwargs,
    )
    add_settings(replay, "--keep")

    add_command("expired", _expired, "--output", "--keep")

    job = add_command("run", _run)
    job.add_argument("job", help="a name that `swipelake jobs` lists")
    job.add_argument(
        "data", help="a folder of tables, or the output folder of the pipeline"
    )
    job.add_argument(
        "--output", help="where a job that writes keeps its tables and checkpoints"
    )
    job.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to this new folder instead of printing it",
    )
    job.add_argument("--rows", type=int, default=20, help="how many rows to print")

    add_command("jobs", _jobs)
    return parser


def build_pipeline_settings(arguments: Namespace) -> PipelineSettings:
    """Build pipeline settings from the parsed `ingest` arguments."""
    return PipelineSettings(
        output=arguments.output,
        subscription=Subscription(
            folder=arguments.folder,
            servers=arguments.servers,
            topic=arguments.topic,
            start=arguments.start,
            fail_on_data_loss=arguments.fail_on_data_loss,
            max_records_per_batch=arguments.cap,
            options=dict(arguments.broker_option),
        ),
        trigger=None if arguments.once else arguments.trigger,
        keep_batches=arguments.keep,
        checkpoints=arguments.checkpoints,
        preview=arguments.preview,
        layers=tuple(arguments.layers),
        windows=Windows(
            tuple(arguments.gold_keys), arguments.window, arguments.lateness
        ),
        file_bytes=arguments.file_bytes,
    )


def _ingest(arguments: Namespace) -> None:
    """Stream a topic into bronze, quarantine, silver, gold and a CSV mirror."""
    settings = build_pipeline_settings(arguments)
    with _create_session(arguments) as spark:
        log_progress(spark)
        Pipeline(spark, settings).run()


def _publish(arguments: Namespace) -> None:
    """Send stored payments to a topic, as JSON messages keyed by card."""
    options = dict(arguments.broker_option)
    publisher = Publisher(
        arguments.folder,
        arguments.servers,
        arguments.topic,
        arguments.partitions,
        options=options,
    )
    with _create_session(arguments) as spark:
        if arguments.follow:
            log_progress(spark)
            payments = stream_files(Folder(spark, arguments.payments), PAYMENT)
            run(
                Query(payments, publisher.sink(spark), Folder(spark, arguments.follow)),
                trigger=arguments.trigger,
            )
        else:
            publisher.send(read_files(spark, [arguments.payments], PAYMENT))


def _show(arguments: Namespace) -> None:
    """Print rows from a layer's latest batch."""
    settings = PipelineSettings(
        arguments.output, windows=Windows(tuple(arguments.gold_keys))
    )
    with _create_session(arguments) as spark:
        layer = Pipeline(spark, settings).layers[arguments.layer]
        layer.read(layer.batch_ids()[-1:]).show(arguments.rows, truncate=False)


def _compact(arguments: Namespace) -> None:
    """Write a compacted copy of the silver layer, organized by event date."""
    # Disable retention so that a batch expiring mid-copy raises an error instead of being silently skipped.
    settings = PipelineSettings(arguments.output, keep_batches=None)
    with _create_session(arguments) as spark:
        silver = Pipeline(spark, settings).layers["silver"]
        compact_by_day(silver, Folder(spark, arguments.target), arguments.file_bytes)


def _replay(arguments: Namespace) -> None:
    """Rebuild silver, quarantine and gold in place from bronze. The job must be stopped and use --keep all."""
    windows = Windows(tuple(arguments.gold_keys), arguments.window)
    options = {
        "keep_batches": arguments.keep,
        "checkpoints": arguments.checkpoints,
        "windows": windows,
    }
    with _create_session(arguments) as spark:
        Pipeline(spark, PipelineSettings(arguments.output, **options)).replay()


def _expired(arguments: Namespace) -> None:
    """List batch folders from earlier runs that are past retention or superseded."""
    settings = PipelineSettings(arguments.output, keep_batches=arguments.keep)
    with _create_session(arguments) as spark:
        for layer in Pipeline(spark, settings).layers.values():
            for batch in layer.expired():
                print(batch)


def _run(arguments: Namespace) -> None:
    """Run one job over a folder of tables."""
    job = find_job(arguments.job)
    options = {"output": arguments.output} if arguments.output else {}
    if not options.keys() <= inspect.signature(job).parameters.keys():
        raise ValueError(
            f"{arguments.job} writes no tables of its own; use --save to keep its result"
        )
    with _create_session(arguments) as spark:
        result = job(spark, arguments.data, **options)
        if arguments.save:
            result.write.parquet(arguments.save)
        else:
            result.show(arguments.rows, truncate=60)


def _jobs(arguments: Namespace) -> None:
    """List the available jobs and their descriptions."""
    for category, jobs in JOBS.items():
        print(category)
        for job in jobs:
            print(f"  {job.__name__:32}{describe_job(job)}")


def _create_session(arguments: Namespace) -> SparkSession:
    num_partitions = arguments.shuffle_partitions
    return build_session(
        options=(
            {"spark.sql.shuffle.partitions": str(num_partitions)}
            if num_partitions
            else None
        )
    )
