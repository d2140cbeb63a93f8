from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from afterward.llm import language_id, quality
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import make_corpus_df, random_text


@pytest.mark.parametrize("n_labelled", [0, 20])
@pytest.mark.parametrize(
    ("module", "fit", "predict"),
    [
        (quality, quality.fit_quality_classifier, quality.score_quality),
        (
            language_id,
            language_id.fit_language_classifier,
            language_id.identify_languages,
        ),
    ],
)
def test_save_classifier_preserves_predictions_and_rejects_overwrite(
    spark, tmp_path, module, fit, predict, n_labelled
):
    documents = make_corpus_df(
        spark, [(doc_id, random_text(doc_id, 30)) for doc_id in range(30)]
    )
    labels = documents.filter(f"doc_id < {n_labelled}").selectExpr(
        "doc_id", "doc_id % 2 AS label"
    )
    model = fit(documents, labels)
    model_dir = str(tmp_path / "model")
    module.save_classifier(spark, model, model_dir)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        module.save_classifier(spark, model, model_dir)
    loaded = module.load_classifier(spark, model_dir)
    assert_same_rows(
        collect_rows(predict(documents, loaded)),
        collect_rows(predict(documents, model)),
    )
