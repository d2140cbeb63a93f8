from __future__ import annotations

import pytest
from pyspark.ml.functions import vector_to_array

from afterward.ml.classifiers import RiskModel
from afterward.operators.sampling import with_class_weight
from afterward.queries import model_inputs
from afterward.runtime import materialize


@pytest.mark.parametrize("kind", ["boosted", "neural"])
def test_scoring_matches_spark_ml_without_vector_udfs_regardless_of_batching(
    spark, awkward_dir, few_rounds, capsys, kind
):
    features = with_class_weight(
        materialize(model_inputs.model_features(spark, awkward_dir))
    )
    model = RiskModel.fit(kind, features.filter("race_clean != 'Caucasian'"))
    assert not model.encoding.encode(features).filter("unseen_levels > 0").isEmpty()
    scored = model.score(features)
    scored.explain()
    assert "UDF(" not in capsys.readouterr().out and scored.columns == [
        *features.columns,
        "risk_score",
    ]

    scores = dict(scored.select("encounter_id", "risk_score").collect())
    spark_ml_scored = model.classifier.transform(model.encoding.vectorize(features))
    expected = dict(
        spark_ml_scored.select(
            "encounter_id", vector_to_array(spark_ml_scored.probability)[1]
        ).collect()
    )
    assert (
        scores == pytest.approx(expected, abs=1e-13) and len(set(scores.values())) > 10
    )
    assert scores == dict(
        model.score(features.repartition(7))
        .select("encounter_id", "risk_score")
        .collect()
    )
    single_row = model.score(features.filter(f"encounter_id = {max(scores)}")).first()
    assert single_row.risk_score == scores[max(scores)]
