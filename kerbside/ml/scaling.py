"""Min-max scaling of numeric columns using their training range."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.ml.stages import Fitter, Stage


@dataclass(eq=False)
class RangeScaler(Fitter):
    """Scales each column to ``(x - min) / (max - min)``, without clipping.

    Nulls are preserved. Unlike in MLlib's scaler, a zero range is treated as 1.
    """

    columns: Sequence[str]

    def _fit(self, dataset: DataFrame) -> "RangeScalerModel":
        min_max_exprs = [
            F.array(F.min(name), F.max(name)).alias(name) for name in self.columns
        ]
        return RangeScalerModel(dataset.agg(*min_max_exprs).first().asDict())


@dataclass(eq=False)
class RangeScalerModel(Stage):
    """Scales columns by their training min and max. Both are None for a column with no values."""

    bounds: dict[str, Sequence[float | None]]

    def _scaled(self, name: str) -> Column:
        low, high = self.bounds[name]
        if low is None:
            return F.lit(None).cast("double")
        return (F.col(name) - low) / ((high - low) or 1.0)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns({name: self._scaled(name) for name in self.bounds})
