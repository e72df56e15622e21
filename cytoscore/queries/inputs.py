"""Load and prepare the input tables and saved models that queries use."""

from __future__ import annotations

from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cytoscore.models.bundles import ModelBundle, save_bundle
from cytoscore.models.linear import LinearModel
from cytoscore.models.node_forest import NodeForest
from cytoscore.operators import records
from cytoscore.operators.keys import deduplicate_by_id
from cytoscore.operators.labeled import build_labeled_table, select_valid_rows
from cytoscore.operators.logistic import fit_logistic
from cytoscore.operators.ordering import sample_for_range_bounds
from cytoscore.operators.scoring import score_records
from cytoscore.operators.splitting import Split, held_out, held_out_with_folds
from cytoscore.sources import schemas
from cytoscore.sources.tables import read_table, table_path
from cytoscore.spec import BIOPSY_SPEC, DIAGNOSES, MEAN_MEASUREMENTS, MEASUREMENTS


@dataclass(frozen=True)
class QueryInputs:
    """Per-query access to the tables and models in a data directory. Models are loaded lazily."""

    spark: SparkSession
    data_dir: str

    def path(self, schema: schemas.TableSchema) -> str:
        return table_path(self.data_dir, schema)

    def table(self, schema: schemas.TableSchema) -> DataFrame:
        return read_table(self.spark, self.path(schema), schema)

    @cached_property
    def biopsies(self) -> DataFrame:
        return self.table(schemas.BIOPSIES)

    def samples(self, *keep: str) -> DataFrame:
        """Return the valid biopsies, deduplicated by ID."""
        return build_labeled_table(self.biopsies, BIOPSY_SPEC, keep)

    def held_out(self, *keep: str) -> AbstractContextManager[Split]:
        """Split and cache ``samples``, using the Parquet metadata row count as a size hint."""
        return held_out(
            self.samples(*keep), BIOPSY_SPEC, size_hint=self.biopsies.count()
        )

    def held_out_with_folds(self) -> AbstractContextManager[Split]:
        return held_out_with_folds(
            self.samples(), BIOPSY_SPEC, size_hint=self.biopsies.count()
        )

    def few_samples(self) -> DataFrame:
        """Return a small random sample of the valid biopsies without a shuffle."""
        return select_valid_rows(sample_for_range_bounds(self.biopsies), BIOPSY_SPEC)

    def scored_samples(self, *keep: str) -> DataFrame:
        """Score the valid, deduplicated biopsies with the saved linear model."""
        valid_rows = select_valid_rows(self.biopsies, BIOPSY_SPEC, keep)
        return score_records(valid_rows, self.linear_model, BIOPSY_SPEC.id_column)

    def checked_requests(self) -> DataFrame:
        return records.parse_feature_arrays(
            self.table(schemas.SCORE_REQUESTS), "measurements", MEASUREMENTS
        )

    def requests(self) -> DataFrame:
        """Return the valid requests, deduplicated by ID."""
        return deduplicate_by_id(
            records.get_valid_records(self.checked_requests()), "request_id"
        )

    def scored_requests(self) -> DataFrame:
        """Score the valid, deduplicated requests with the saved linear model."""
        valid_requests = records.get_valid_records(self.checked_requests())
        return score_records(valid_requests, self.linear_model, "request_id")

    def checked_entries(self) -> DataFrame:
        return records.validate_feature_columns(
            self.table(schemas.FORM_ENTRIES), MEAN_MEASUREMENTS
        )

    def entries(self) -> DataFrame:
        """Return the valid form entries, deduplicated by ID."""
        return deduplicate_by_id(
            records.get_valid_records(self.checked_entries()), "entry_id"
        )

    def few_entries(self) -> DataFrame:
        """Return a small random sample of the valid form entries without a shuffle."""
        return records.get_valid_records(
            sample_for_range_bounds(self.checked_entries())
        )

    def save_logistic_bundle(self, model_dir: str) -> ModelBundle:
        """Fit the logistic model on the training set and save it as the bundle in ``model_dir``."""
        with self.held_out() as split:
            model = fit_logistic(split.train, BIOPSY_SPEC).model
        return save_bundle(self.spark, ModelBundle(model), model_dir)

    @cached_property
    def linear_model(self) -> LinearModel:
        path = self.path(schemas.SAVED_LINEAR)
        return LinearModel.load(self.spark, path, MEASUREMENTS, DIAGNOSES)

    @cached_property
    def forest(self) -> NodeForest:
        path = self.path(schemas.SAVED_FOREST)
        return NodeForest.load(self.spark, path, MEAN_MEASUREMENTS, DIAGNOSES)
