"""Tests that streaming results match batch results regardless of arrival order, micro-batching and restarts."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from afterward.ml.classifiers import RiskModel
from afterward.ml.features import model_features
from afterward.operators.evaluation import with_decisions
from afterward.operators.sampling import with_class_weight
from afterward.queries import inputs
from afterward.queries.sql import load_statements
from afterward.runtime import materialize
from afterward.sources.files import Folder
from afterward.sources.store import Store
from afterward.sources.tables import read_table, stream_table
from afterward.streaming import encounters
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import awkward_tables, append_input_file


@pytest.fixture
def run_with_restart(spark, store, tmp_path: Path, monkeypatch):
    """Run a job on two input batches, failing it once after the store commits a batch but before Spark does."""

    def run(job, *table_names) -> Store:
        def process_available():
            streams = (
                stream_table(spark, str(tmp_path), name, files_per_batch=1)
                for name in table_names
            )
            job(Store(spark, store.root), *streams).awaitTermination()

        def commit_then_fail(self, name, document, create_json=Folder.create_json):
            create_json(self, name, document)
            raise OSError("stopped")

        for name in table_names:
            append_input_file(tmp_path, name, awkward_tables()[name][::2])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(Folder, "create_json", commit_then_fail)
            process_available()
        for name in table_names:
            append_input_file(tmp_path, name, awkward_tables()[name][1::2])
        process_available()
        return Store(spark, store.root)

    return run


def test_streamed_discharge_scores_and_tiers_match_batch(
    spark, run_with_restart, awkward_dir, few_rounds
):
    features_df = model_features(
        inputs.load_cohort(spark, awkward_dir), "patient_nbr", "discharged_at"
    )
    model = RiskModel.fit("boosted", with_class_weight(materialize(features_df)))
    store = run_with_restart(
        partial(encounters.score_discharges, model=model), "raw_encounters"
    )
    streamed_df = store.read(encounters.DISCHARGE_SCORES)
    assert_same_rows(
        collect_rows(streamed_df),
        collect_rows(
            with_decisions(model.score(features_df)).select(streamed_df.columns)
        ),
    )
