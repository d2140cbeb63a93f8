"""Model inputs: features, the train/holdout split, feature encoding and TF-IDF weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from afterward.functions.fields import TEXT_FIELD
from afterward.ml import encoding, features, registry, text
from afterward.operators import sampling
from afterward.operators.cleaning import select_fields
from afterward.operators.ordering import deduplicate_by_key
from afterward.plans import training
from afterward.queries import inputs
from afterward.runtime import materialize
from afterward.sources.store import Store
from afterward.sources.tables import read_table


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table with the label and 32 features for every encounter."""
    return features.model_features(inputs.load_cohort_with_drug_counts(spark, data_dir))


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the model features from the normalised tables, as is done at serving time."""
    return features.serving_features(inputs.load_clinical_tables(spark, data_dir))


def train_serve_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each feature differs between training and serving."""
    return features.train_serve_skew(
        model_features(spark, data_dir), serving_features(spark, data_dir)
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stratified 80/20 train/holdout split with balanced class weights."""
    labels = materialize(
        select_fields(inputs.load_cohort(spark, data_dir), "encounter_id", "label")
    )
    split_df = sampling.stratified_split(labels)
    training.write_split_report(Store.scratch(spark, "split"), split_df)
    return split_df


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the numeric features to zero mean and unit variance."""
    numeric_features = materialize(
        model_features(spark, data_dir).select("encounter_id", *features.NUMERIC)
    )
    return encoding.standardize(numeric_features, encoding.fit_scales(numeric_features))


def encoded_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the encoded feature names in vector index order."""
    return _get_cohort_encoding(spark, data_dir).slot_table(spark)


def encode_new_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the cohort's saved encoding to new records, including those with unseen categorical levels."""
    corrections = deduplicate_by_key(
        read_table(spark, data_dir, "encounter_corrections"), "correction_id"
    )
    features_df = select_fields(
        corrections, "correction_id", "encounter_id", *features.FEATURES
    )
    encoded = _get_cohort_encoding(spark, data_dir).encode(features_df)
    return encoded.select("correction_id", "encounter_id", "features", "unseen_levels")


def diagnosis_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for each encounter's diagnosis text over the 50 most frequent terms."""
    tokenized = text.with_tokens(
        materialize(
            select_fields(
                inputs.load_cohort(spark, data_dir), "encounter_id", TEXT_FIELD
            )
        )
    )
    return text.Tfidf.fit(tokenized).weights(tokenized)


def _get_cohort_encoding(spark: SparkSession, data_dir: str) -> encoding.Encoding:
    store = Store.scratch(spark, "encoding")
    registry.save_encoding(
        store, "cohort_encoding", encoding.Encoding.fit(model_features(spark, data_dir))
    )
    return registry.load_encoding(store, "cohort_encoding")
