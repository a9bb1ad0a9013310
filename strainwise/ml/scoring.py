"""A two-stage pipeline that scores any two sequence columns against each other."""

from __future__ import annotations

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from strainwise.functions.distance import edit_distance, max_length
from strainwise.functions.sql import PERCENT_DIFFERENCE, PERCENT_SIMILARITY


class EditDistance(
    Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Adds the ``distance`` and ``max_len`` of the two ``inputCols``."""

    def __init__(self, inputCols: list[str] | None = None) -> None:
        super().__init__()
        self._set(inputCols=inputCols)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        left, right = self.getInputCols()
        return dataset.withColumns(
            {"distance": edit_distance(left, right), "max_len": max_length(left, right)}
        )


def build_scoring_pipeline(left: str, right: str) -> PipelineModel:
    """Build a pipeline that appends edit distance and percentage columns. It needs no fitting."""
    percentages = SQLTransformer(
        statement=f"SELECT *, {PERCENT_DIFFERENCE} AS diff_pct, "
        f"{PERCENT_SIMILARITY} AS similarity_pct FROM __THIS__"
    )
    return PipelineModel([EditDistance([left, right]), percentages])
