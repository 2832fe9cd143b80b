"""Load register dumps into a store and enrich their owners, from a scheduler or a shell."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from canteiro.plans.stages import (
    STAGES,
    DumpLayout,
    ExtractFailed,
    PipelineSettings,
    run_stages,
)
from canteiro.scratch import new_scratch_path, scratch_scope
from canteiro.session import build_session
from canteiro.sources.archives import ArchiveLimits, archives_in_folder
from canteiro.sources.downloads import DownloadPolicy, download_archives
from canteiro.sources.fetch import RateLimit, live_provider
from canteiro.sources.filesystem import FileSystem
from canteiro.sources.http_lookup import HttpLookup
from canteiro.sources.store import MissingTable, Store

# At the default rate limit this commits every few minutes, which bounds the work an interrupted run has to redo.
KEYS_PER_COMMIT = 10_000


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected stages and print their counts as one line of JSON."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.stage in ("all", "extract") and bool(options.archives) == bool(
        options.download
    ):
        parser.error("extracting needs either --archives or --download")
    if options.stage in ("all", "enrich", "retry") and not options.lookup_url:
        parser.error("enriching and retrying need --lookup-url")
    try:
        settings = _build_settings(options)
        rate_limit = RateLimit(
            parallelism=options.parallelism, pause_seconds=options.pause_seconds
        )
        lookup = options.lookup_url and HttpLookup(options.lookup_url)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("canteiro").setLevel(
        logging.WARNING if options.quiet else logging.INFO
    )
    spark = build_session()
    store = Store(spark, options.store)
    provider = live_provider(lookup, rate_limit, options.call_log) if lookup else None
    with scratch_scope(spark):
        archives_df = (
            _read_archives(spark, options)
            if options.stage in ("all", "extract")
            else None
        )
        try:
            counts = run_stages(
                store,
                options.stage,
                archives=archives_df,
                provider=provider,
                settings=settings,
            )
        except (ExtractFailed, MissingTable) as error:
            parser.exit(1, f"{error}\n")
    print(json.dumps(counts))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "canteiro", description=__doc__, formatter_class=ArgumentDefaultsHelpFormatter
    )
    parser.add_argument("store", help="folder of the table store")
    parser.add_argument(
        "--stage", choices=["all", *STAGES], default="all", help="what to run"
    )
    parser.add_argument("--quiet", action="store_true", help="log only warnings")

    add_arg = parser.add_argument_group("extract").add_argument
    add_arg(
        "--archives", metavar="FOLDER", help="landed ZIP files, in one folder per feed"
    )
    add_arg(
        "--download",
        nargs="+",
        action="append",
        metavar=("FEED", "URL"),
        help="a feed and its mirrors; repeatable",
    )
    add_arg(
        "--download-attempts",
        type=int,
        default=DownloadPolicy.attempts,
        help="tries per feed",
    )
    add_arg(
        "--allow-stale",
        action="store_true",
        help="go on with the previous raw load if a source is down",
    )
    add_arg(
        "--keep-going",
        action="store_true",
        help="only report the feeds whose newest archive is refused",
    )
    add_arg(
        "--max-bytes", type=int, default=0, help="refuse larger archives; 0 for no cap"
    )
    add_arg(
        "--max-unpacked-bytes",
        type=int,
        default=0,
        help="refuse archives that unpack to more; 0 for no cap",
    )

    add_arg = parser.add_argument_group("transform").add_argument
    add_arg(
        "--cutoff",
        type=date.fromisoformat,
        default=PipelineSettings.cutoff,
        help="first registration day to keep",
    )
    for field in fields(DumpLayout):
        add_arg(
            f"--{field.name.replace('_', '-')}",
            default=field.default,
            metavar="NAME",
            help="its name in the dumps",
        )

    add_arg = parser.add_argument_group("enrich and retry").add_argument
    add_arg(
        "--lookup-url",
        metavar="TEMPLATE",
        help="address of the lookup service, with {cnpj} for the key",
    )
    add_arg(
        "--first-attempts",
        type=int,
        default=PipelineSettings.first_attempts,
        help="calls allowed for a new key",
    )
    add_arg(
        "--retry-attempts",
        type=int,
        default=PipelineSettings.retry_attempts,
        help="calls allowed for a failed key",
    )
    add_arg(
        "--parallelism", type=int, default=RateLimit.parallelism, help="calls in flight"
    )
    add_arg(
        "--pause-seconds",
        type=float,
        default=RateLimit.pause_seconds,
        help=f"rest after every {RateLimit.batch_size} keys",
    )
    add_arg(
        "--keys-per-commit",
        type=int,
        default=KEYS_PER_COMMIT,
        help="keys whose results are published together",
    )
    add_arg("--call-log", metavar="FOLDER", help="keep every call and its answer here")
    return parser


def _build_settings(options: Namespace) -> PipelineSettings:
    return PipelineSettings(
        cutoff=options.cutoff,
        layout=DumpLayout(
            *(getattr(options, field.name) for field in fields(DumpLayout))
        ),
        limits=ArchiveLimits(options.max_bytes, options.max_unpacked_bytes),
        allow_stale=options.allow_stale,
        strict=not options.keep_going,
        first_attempts=options.first_attempts,
        retry_attempts=options.retry_attempts,
        batch_size=options.keys_per_commit,
    )


def _read_archives(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Return the archives to load, or ``None`` if the landing folder is missing or contains no archives."""
    if options.download:
        mirrors = [(feed, urls) for feed, *urls in options.download]
        feeds_df = spark.createDataFrame(mirrors, "feed_id string, urls array<string>")
        policy = DownloadPolicy(
            attempts=options.download_attempts, max_bytes=options.max_bytes
        )
        return download_archives(feeds_df, new_scratch_path(spark, "downloads"), policy)
    if not FileSystem(spark, options.archives).exists(options.archives):
        return None
    archives_df = archives_in_folder(spark, options.archives)
    return None if archives_df.isEmpty() else archives_df
