"""Build an argparse application with one subcommand per Spark job."""

import argparse
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from blotter.session import build_session
from blotter.sources.tables import MissingInput

Arguments = argparse.Namespace
Job = Callable[[SparkSession, Arguments], object]


@dataclass(frozen=True)
class CommandLineApp:
    """A command-line application that dispatches subcommands to Spark jobs.

    `commands` maps each subcommand to its job and its space-separated argument names. Arguments with no entry
    in `options` are treated as paths. Exceptions in `user_errors` exit with a message instead of a traceback.
    """

    name: str
    description: str
    commands: Mapping[str, tuple[Job, str]]
    options: Mapping[str, Mapping]
    user_errors: tuple[type[Exception], ...] = (MissingInput,)

    def parser(self) -> argparse.ArgumentParser:
        parser = argparse.ArgumentParser(self.name, description=self.description)
        parser.add_argument(
            "--master",
            help="Spark master URL (default: as given to spark-submit, else local)",
        )
        parser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        subparsers = parser.add_subparsers(required=True, metavar="command")
        for name, (job, arg_names) in self.commands.items():
            subparser = subparsers.add_parser(
                name, help=job.__doc__, description=job.__doc__
            )
            subparser.set_defaults(job=job)
            for arg_name in arg_names.split():
                subparser.add_argument(
                    arg_name, **self.options.get(arg_name, {"help": "a path"})
                )
        return parser

    def run(self, argv: Sequence[str] | None = None) -> None:
        args = self.parser().parse_args(argv)
        logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
        logging.getLogger("blotter").setLevel(logging.INFO)
        spark_conf = dict(setting.split("=", 1) for setting in args.conf)
        try:
            args.job(build_session(args.master, spark_conf), args)
        except self.user_errors as error:
            raise SystemExit(f"{self.name}: {error}") from error
