"""Storage for classifiers and encoder weights. Saves are atomic and retain earlier versions."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starsift.ml.arrays import from_matrix, to_matrix
from starsift.sources.folders import (
    Folder,
    SnapshotTable,
    VersionedOutput,
    create_literal_df,
    read_parquet,
)

_WEIGHTS_SCHEMA = "feature bigint, weights array<double>"
_TUNING_SCHEMA = (
    "num_features int, setting double, folds int, fold_scores array<double>, mean_score double, "
    "chosen boolean"
)


class ModelStore:
    """Stores classifiers and tuning records in ``<root>/<family>/<day>``; tracks which to serve."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._promotions = SnapshotTable(spark, f"{root}/promoted")

    def has(self, family: str, day: str) -> bool:
        return self._versions(family, day).current() is not None

    def require_absent(self, family: str, day: str) -> None:
        if self.has(family, day):
            raise FileExistsError(
                f"a {family} model of {day} is saved; ask to overwrite it"
            )

    def save(
        self,
        model: PipelineModel,
        family: str,
        day: str,
        overwrite: bool = False,
        tuning: Sequence[tuple] = (),
    ) -> str:
        """Save a model with its optional ``tuning`` record and return its path.

        An existing model is superseded only if ``overwrite`` is set.
        """
        if not overwrite:
            self.require_absent(family, day)

        def write_model(staging_path: str) -> None:
            model.save(staging_path)
            if tuning:
                tuning_df = create_literal_df(self._spark, _TUNING_SCHEMA, tuning)
                tuning_df.coalesce(1).write.parquet(f"{staging_path}/tuning")

        return self._versions(family, day).publish(write_model)

    def load(self, family: str, day: str) -> PipelineModel:
        return PipelineModel.load(self._path(family, day))

    def tuning(self, day: str) -> DataFrame:
        """Return the tuning records, with fold scores, of every ``family`` saved for ``day``."""
        tuning_df = create_literal_df(self._spark, f"family string, {_TUNING_SCHEMA}")
        for family in Folder(self._spark, self._root).names():
            if self.has(family, day):
                family_df = read_parquet(
                    self._spark, _TUNING_SCHEMA, f"{self._path(family, day)}/tuning"
                )
                tuning_df = tuning_df.unionByName(
                    family_df.withColumn("family", F.lit(family))
                )
        return tuning_df

    def promote(self, day: str) -> None:
        """Promote the day's model with the best mean fold score, using only the tuning records.

        Models without a score rank last, and ties are broken alphabetically by family name.
        """
        candidates_df = self.tuning(day).filter("chosen")
        best = candidates_df.orderBy(F.desc_nulls_last("mean_score"), "family").first()
        if best is None:
            raise FileNotFoundError(f"no tuned model of {day} is saved in {self._root}")
        row = (best.family, day, self._versions(best.family, day).latest())
        promotion_df = create_literal_df(
            self._spark, "family string, day string, version int", [row]
        )
        self._promotions.replace(promotion_df)

    def promotion(self) -> Row:
        """Return the ``family``, ``day`` and ``version`` of the model promoted for serving."""
        return self._promotions.read().first()

    def load_promoted(self) -> PipelineModel:
        family, day, version = self.promotion()
        return PipelineModel.load(self._versions(family, day).path(version))

    def days(self, family: str) -> list[str]:
        """Return the days with a saved model of ``family``, in sorted order."""
        folders = Folder(self._spark, f"{self._root}/{family}").names()
        return [day for day in folders if self.has(family, day)]

    def _path(self, family: str, day: str) -> str:
        path = self._versions(family, day).current()
        if path is None:
            raise FileNotFoundError(
                f"no {family} model of {day} is saved in {self._root}"
            )
        return path

    def _versions(self, family: str, day: str) -> VersionedOutput:
        return VersionedOutput(self._spark, f"{self._root}/{family}/{day}")


class WeightStore:
    """Stores an encoder's weight matrix, whose size depends on the encoder and not on the data."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._versions = VersionedOutput(spark, root)

    def load(self) -> np.ndarray | None:
        """Load the latest weights, or return ``None`` if none have been saved."""
        path = self._versions.current()
        if path is None:
            return None
        weights_table = (
            read_parquet(self._spark, _WEIGHTS_SCHEMA, path)
            .toArrow()
            .sort_by("feature")
        )
        return to_matrix(weights_table["weights"])

    def save(self, weights: np.ndarray, step: str = "weights") -> None:
        """Save weights together with the name of the training ``step`` that produced them."""
        weights_table = pa.table(
            {"feature": np.arange(len(weights)), "weights": from_matrix(weights)}
        )
        weights_df = self._spark.createDataFrame(
            weights_table, _WEIGHTS_SCHEMA
        ).coalesce(1)
        self._versions.publish(
            lambda staging_path: weights_df.write.parquet(f"{staging_path}/{step}")
        )

    def was_saved_by(self, step: str) -> bool:
        """Return whether ``step`` produced the latest weights and must be skipped on restart."""
        path = self._versions.current()
        return path is not None and Folder(self._spark, f"{path}/{step}").exists()
