"""Command-line interface: ``python -m afterward <job> --input <table directory> --output <store>``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame

from afterward.functions.fields import DRUG_COUNTS
from afterward.functions.risk import INTERVENTION_THRESHOLD
from afterward.ml.registry import load_model
from afterward.operators.cleaning import build_cohort
from afterward.operators.costs import CostAssumptions
from afterward.operators.evaluation import join_scores_to_encounters
from afterward.operators.fairness import PROTECTED_ATTRIBUTES
from afterward.plans import (
    care_team,
    clinical_tables,
    explanations,
    maintenance,
    policy,
    preparation,
    publishing,
    refresh,
    release,
    removals,
    reports,
    scoring,
    training,
)
from afterward.queries.catalogue import all_queries
from afterward.runtime import get_session, materialize
from afterward.sources.extracts import read_lines
from afterward.sources.store import Store
from afterward.sources.tables import extract_path, read_table, stream_table
from afterward.streaming import care_team as care_team_streams
from afterward.streaming import encounters as encounter_streams

_AUDIT_COMMANDS = ("audit", "audit_policy")
# Option name -> (type, help text, name prefixes of the jobs that accept it).
_JOB_OPTIONS = {
    "every": (str, "keep running at this interval, such as '5 minutes'", ("stream_",)),
    "model_from": (
        str,
        "store that holds the model, if not the output",
        ("stream_scores",),
    ),
    "tables_from": (
        str,
        "store that holds the maintained tables, if not the output",
        ("publish",),
    ),
    "max_train_rows": (
        int,
        "fit to a uniform sample of this many train rows instead of all",
        ("train",),
    ),
    "threshold": (float, "score from which a stay is flagged", _AUDIT_COMMANDS),
    "intervention_cost": (int, "dollars per flagged stay", _AUDIT_COMMANDS),
    "readmission_cost": (int, "dollars per readmission", _AUDIT_COMMANDS),
    "efficacy": (
        float,
        "share of readmissions that an intervention averts",
        _AUDIT_COMMANDS,
    ),
}


@dataclass(frozen=True)
class Jobs:
    """CLI jobs that run against a store. Each method's name and docstring become its subcommand and help text.

    Jobs that analyse encounters read the store's cleaned table, which reflects all incremental loads, corrections
    and deletions. They fall back to the raw extract if that table does not exist.
    """

    store: Store
    source: str | None
    every: str | None = None
    model_from: str | None = None
    tables_from: str | None = None
    max_train_rows: int | None = None
    threshold: float | None = None
    economics: CostAssumptions = CostAssumptions()

    def refresh(self) -> DataFrame:
        """Run the full pipeline (clean, build tables, report, train, score, export), resuming any interrupted run."""
        return refresh.full_refresh(
            self.store, extract_path(self.store.spark, self._input)
        )

    def ingest_csv(self) -> DataFrame:
        """Parse the input CSV extracts into typed columns and quarantine invalid lines."""
        preparation.ingest_lines(self.store, read_lines(self.store.spark, self._input))
        return self.store.row_counts(preparation.INGESTED, preparation.REJECTED_LINES)

    def load_codes(self) -> DataFrame:
        """Split the code dictionary into lookup tables."""
        return preparation.load_code_dictionaries(
            self.store, self._table("code_file_lines")
        )

    def clean(self) -> DataFrame:
        """Write the cleaned encounter table."""
        preparation.clean_extract(
            self.store, extract_path(self.store.spark, self._input)
        )
        return self.store.read(preparation.CLEANING_REPORT)

    def build_tables(self) -> DataFrame:
        """Rebuild the cleaned, patient, encounter, diagnosis and medication tables from the extract."""
        return maintenance.load_extract(
            self.store, extract_path(self.store.spark, self._input)
        )

    def load_csv(self) -> DataFrame:
        """Ingest the input CSV extracts and append new encounters to the stored tables."""
        maintenance.load_delivery(self.store, read_lines(self.store.spark, self._input))
        return self.store.row_counts("encounters", preparation.REJECTED_LINES)

    def maintain(self) -> DataFrame:
        """Apply incremental loads, corrections and deletions to the stored tables, building them first if needed."""
        maintenance.maintain_tables(self.store, self._input)
        return self.store.read("encounters").groupBy("record_source").count()

    def publish(self) -> DataFrame:
        """Publish statistics, dashboard, worklist, search pages and chart lookups from the maintained tables."""
        source = (
            Store(self.store.spark, self.tables_from)
            if self.tables_from
            else self.store
        )
        if source is self.store and not maintenance.is_loaded(source):
            maintenance.maintain_tables(source, self._input)
        logs = map(self._table, ("triage_updates", "saved_searches", "chart_lookups"))
        publishing.publish_reports(source, self.store, *logs)
        return publishing.overview(self.store).groupBy("output_name").count()

    def merge_corrections(self) -> None:
        """Apply encounter corrections to the stored clinical tables."""
        clinical_tables.merge_corrections(
            self.store, self._table("encounter_corrections")
        )

    def remove_patients(self) -> DataFrame:
        """Permanently delete the requested patients from all stored tables."""
        return clinical_tables.remove_patients(
            self.store, self._table("removal_requests")
        )

    def statistics(self) -> DataFrame:
        """Write the base rate and hypothesis test report."""
        return reports.write_statistical_report(self.store, self._cohort())

    def train(self) -> DataFrame:
        """Train and compare the four models, and save the serving model."""
        return training.train_and_compare(
            self.store, self._cohort(), max_train_rows=self.max_train_rows
        )

    def release(self) -> DataFrame:
        """Calibrate the serving model, training it first if needed, and retune its threshold."""
        training.ensure_serving_model(self.store, self._cohort())
        return release.release_model(self.store)

    def score(self) -> DataFrame:
        """Score the stored clinical tables with the saved serving model."""
        scoring.score_tables(self.store, clinical_tables.read_tables(self.store))
        return self.store.row_counts(scoring.SCORES)

    def explain(self) -> DataFrame:
        """Write risk factors for the chart lookup encounters using the saved serving model, falling back to rules."""
        tables = clinical_tables.read_tables(self.store).only_encounters(
            self._table("chart_lookups")
        )
        self.store.replace(
            explanations.EXPLANATIONS,
            explanations.explain_encounters(self.store, tables),
        )
        return self.store.row_counts(explanations.EXPLANATIONS)

    def calibrate(self) -> DataFrame:
        """Save the mapping from each model's logged scores to observed readmission rates."""
        scoring.calibrate(
            self.store,
            join_scores_to_encounters(self._table("score_log"), self._cohort()),
        )
        return self.store.read(scoring.CALIBRATION)

    def audit(self) -> DataFrame:
        """Write the survival, fairness, drift and cost reports for the logged scores."""
        threshold = INTERVENTION_THRESHOLD if self.threshold is None else self.threshold
        score_log = self._table("score_log")
        return reports.write_audit_reports(
            self.store, score_log, self._cohort(), threshold, economics=self.economics
        )

    def audit_policy(self) -> DataFrame:
        """Write the fairness and cost reports at the given threshold (default: each model's tuned threshold)."""
        scored = join_scores_to_encounters(
            self._table("score_log"), self._cohort(), *PROTECTED_ATTRIBUTES.values()
        )
        policy.write_policy_reports(
            self.store, materialize(scored), self.threshold, self.economics
        )
        return policy.summarise_policy_reports(self.store)

    def dashboard(self) -> DataFrame:
        """Write the quality dashboard from the stored clinical tables."""
        return reports.write_dashboard(
            self.store, clinical_tables.read_tables(self.store)
        )

    def triage(self) -> None:
        """Apply care team updates to the current triage status table."""
        care_team.apply_triage_updates(self.store, self._table("triage_updates"))

    def answer(self) -> DataFrame:
        """Apply guardrails to discharge assistant requests and generate responses."""
        requests, score_log, guidelines = map(
            self._table, ("assistant_requests", "score_log", "guidelines")
        )
        responses = care_team.answer_requests(
            self.store, requests, self._cohort(), score_log, guidelines
        )
        return responses.groupBy("status").count()

    def stream_encounters(self) -> None:
        """Stream incoming extracts into the clinical tables."""
        encounter_streams.load_encounters(
            self.store, self._stream("raw_encounters"), self.every
        ).awaitTermination()

    def stream_scores(self) -> None:
        """Score incoming discharges with the saved serving model."""
        model_store = (
            Store(self.store.spark, self.model_from) if self.model_from else self.store
        )
        records = self._stream("raw_encounters")
        model = load_model(model_store, training.SERVING_MODEL)
        encounter_streams.score_discharges(
            self.store, records, model, self.every
        ).awaitTermination()

    def stream_drift(self) -> None:
        """Monitor incoming encounters for monthly drift."""
        encounter_streams.save_drift_baseline(self.store, self._cohort())
        encounter_streams.watch_drift(
            self.store, self._stream("raw_encounters"), self.every
        ).awaitTermination()

    def stream_triage(self) -> None:
        """Maintain current triage statuses from incoming updates."""
        care_team_streams.track_triage_status(
            self.store, self._stream("triage_updates"), self.every
        ).awaitTermination()

    def stream_worklist(self) -> None:
        """Maintain the high-risk worklist from incoming discharges and triage updates."""
        records = self._stream("raw_encounters")
        updates = self._stream("triage_updates")
        care_team_streams.keep_worklist(
            self.store, records, updates, self.every
        ).awaitTermination()

    def stream_answers(self) -> None:
        """Answer incoming requests from the stored tables and scores, training and scoring first if needed."""
        if scoring.SCORES not in self.store:
            training.ensure_serving_model(self.store, self._cohort())
            self.score()
        requests = self._stream("assistant_requests")
        guidelines = self._table("guidelines")
        care_team_streams.serve_assistant(
            self.store, requests, guidelines, self.every
        ).awaitTermination()

    def stream_guardrails(self) -> None:
        """Apply guardrails to incoming requests and count refusals per day."""
        requests = self._stream("assistant_requests")
        care_team_streams.monitor_guardrails(
            self.store, requests, self.every
        ).awaitTermination()

    def compact(self) -> None:
        """Compact each stored table into one directory, then print current paths and those that can be purged."""
        for name in self.store.tables:
            self.store.compact(name)
            print("current", name, *self.store.folders(name))
        for folder in self.store.superseded_folders():
            print("superseded", folder)

    @property
    def _input(self) -> str:
        if self.source is None:
            raise SystemExit("This job needs --input.")
        return self.source

    def _table(self, name: str) -> DataFrame:
        return read_table(self.store.spark, self._input, name)

    def _stream(self, name: str) -> DataFrame:
        return stream_table(self.store.spark, self._input, name)

    def _cohort(self) -> DataFrame:
        if preparation.CLEANED in self.store:
            return self.store.read(preparation.CLEANED)
        return build_cohort(
            removals.exclude_removed(self.store, self._table("raw_encounters")),
            derive_first=DRUG_COUNTS,
        )


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("afterward").setLevel(logging.INFO)
    result = args.run(args)
    if result is not None:
        result.show(args.rows, truncate=60)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="afterward", description="30-day readmission analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument(
            "--master", help="Spark master; by default that of spark-submit"
        )
        subparser.add_argument(
            "--rows", type=int, default=40, help="how many result rows to print"
        )
        subparser.set_defaults(run=handler)
        return subparser

    for name, job in vars(Jobs).items():
        if not name.startswith("_"):
            job_parser = add_command(name.replace("_", "-"), _run_job, job.__doc__)
            job_parser.add_argument("--input", help="folder of input tables")
            job_parser.add_argument(
                "--output", required=True, help="folder of the store"
            )
            job_parser.set_defaults(job=job)
            for option, (option_type, help_text, job_prefixes) in _JOB_OPTIONS.items():
                if name.startswith(job_prefixes):
                    job_parser.add_argument(
                        f"--{option.replace('_', '-')}",
                        type=option_type,
                        help=help_text,
                    )

    query_parser = add_command("query", _run_query, "Run one analysis by name.")
    query_parser.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_parser.add_argument("--input", required=True, help="folder of input tables")
    query_parser.add_argument(
        "--save-to", help="new folder for the whole result as Parquet"
    )

    sql_parser = add_command(
        "sql", _run_sql, "Run SQL over the tables and reports of a store."
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument("--output", required=True, help="folder of the store")
    return parser


def _run_job(args: argparse.Namespace) -> DataFrame | None:
    options = {
        name: value
        for name, value in vars(args).items()
        if name in _JOB_OPTIONS and value is not None
    }
    costs = CostAssumptions(
        **{
            field.name: options.pop(field.name)
            for field in fields(CostAssumptions)
            if field.name in options
        }
    )
    return args.job(
        Jobs(
            Store(get_session(args.master), args.output),
            args.input,
            economics=costs,
            **options,
        )
    )


def _run_query(args: argparse.Namespace) -> DataFrame:
    spark = get_session(args.master)
    result = all_queries()[args.name](spark, args.input)
    if args.save_to is None:
        return result
    result.write.parquet(args.save_to)
    return spark.read.parquet(args.save_to)


def _run_sql(args: argparse.Namespace) -> DataFrame:
    store = Store(get_session(args.master), args.output)
    store.create_views()
    return store.spark.sql(args.statement)
