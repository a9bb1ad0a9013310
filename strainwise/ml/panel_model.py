"""Nearest-neighbour classification as an estimator whose model stores the panel of knowns."""

from __future__ import annotations

import json
from dataclasses import astuple

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
)
from pyspark.sql import DataFrame

from strainwise.functions.distance import EditCosts
from strainwise.operators.matching import validate_self_similarity, with_closest_known
from strainwise.operators.panel import Panel
from strainwise.storage import read_text, write_text


class PanelClassifier(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits a model that stores a snapshot of a table of knowns with ``seq_id`` and ``sequence``.

    The model also outputs the match's ``labelCols``. With ``costs`` it matches by lowest edit cost.
    """

    costs = Param(
        Params._dummy(), "costs", "the three edit costs", TypeConverters.toListInt
    )
    labelCols = Param(
        Params._dummy(), "labelCols", "columns kept", TypeConverters.toListString
    )

    def __init__(
        self, costs: EditCosts | None = None, labelCols: tuple[str, ...] = ()
    ) -> None:
        super().__init__()
        self._set(costs=astuple(costs) if costs else [], labelCols=labelCols)

    def _fit(self, dataset: DataFrame) -> PanelModel:
        panel = Panel.of(dataset, *self.getOrDefault(self.labelCols))
        costs = self.getOrDefault(self.costs)
        return PanelModel(panel.snapshot(), EditCosts(*costs) if costs else None)


class PanelModel(Model, MLReadable, MLWritable):
    """Adds the closest known and its scores to each row of a batch or streaming DataFrame.

    The added columns are null if ``sequence`` is null or the panel is empty.
    """

    def __init__(self, panel: Panel, costs: EditCosts | None = None) -> None:
        super().__init__()
        self.panel, self.costs = panel, costs

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_closest_known(self.panel, dataset, self.costs, outer=True)

    def self_test(self) -> None:
        """Raise unless the model scores each of its own knowns at 100% similarity."""
        knowns = self.panel.knowns.select("known_id", "sequence").toDF(
            "seq_id", "sequence"
        )
        validate_self_similarity(with_closest_known(self.panel, knowns, outer=True))

    def write(self) -> PanelModelWriter:
        return PanelModelWriter(self)

    @classmethod
    def read(cls) -> PanelModelReader:
        return PanelModelReader()


class PanelModelWriter(DefaultParamsWriter):
    """Saves the knowns and costs with the standard metadata, making the model self-contained."""

    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        knowns = self.instance.panel.knowns
        costs = self.instance.costs
        knowns.write.parquet(f"{path}/knowns")
        settings = {"schema": knowns.schema.toDDL(), "costs": costs and astuple(costs)}
        write_text(self.sparkSession, f"{path}/settings.json", json.dumps(settings))


class PanelModelReader(MLReader):
    """Loads a model saved by ``PanelModelWriter``."""

    def load(self, path: str) -> PanelModel:
        settings = json.loads(read_text(self.sparkSession, f"{path}/settings.json"))
        knowns = self.sparkSession.read.schema(settings["schema"]).parquet(
            f"{path}/knowns"
        )
        return PanelModel(
            Panel(knowns), settings["costs"] and EditCosts(*settings["costs"])
        )
