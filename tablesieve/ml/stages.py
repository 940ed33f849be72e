"""``pyspark.ml`` stages that wrap the cleaner and encoder for use in ``Pipeline`` and ``CrossValidator``."""

from dataclasses import asdict, astuple

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame

from tablesieve.ml.encoding import FeatureEncoder
from tablesieve.operators.cleaner import TableCleaner
from tablesieve.operators.columns import Roles
from tablesieve.operators.repairs import RepairRules
from tablesieve.operators.screening import DEFAULT_THRESHOLDS, ScreeningThresholds


def _make_param(name: str, doc: str, converter=TypeConverters.toFloat) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _HasRoles(HasLabelCol):
    categoricalCols = _make_param(
        "categoricalCols", "the categorical features", TypeConverters.toListString
    )
    numericCols = _make_param(
        "numericCols", "the numeric features", TypeConverters.toListString
    )

    def _set_roles(self, roles: Roles | None) -> None:
        if roles:
            self._set(
                categoricalCols=roles.categorical,
                numericCols=roles.numeric,
                labelCol=roles.label,
            )

    def _roles(self) -> Roles:
        return Roles(
            *map(
                self.getOrDefault,
                (self.categoricalCols, self.numericCols, self.labelCol),
            )
        )


class _FittedModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.fitted.save(self.sparkSession, f"{path}/fitted")


class _FittedModelReader(DefaultParamsReader):
    def load(self, path: str) -> "_FittedModel":
        model = super().load(path)
        model.fitted = model.fitted_type.load(self.sparkSession, f"{path}/fitted")
        return model


class _FittedModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for models that wrap a ``fitted`` object with its own ``save`` and ``load`` methods."""

    fitted_type: type

    def __init__(self, fitted: TableCleaner | FeatureEncoder | None = None) -> None:
        super().__init__()
        self.fitted = fitted

    def write(self) -> _FittedModelWriter:
        return _FittedModelWriter(self)

    @classmethod
    def read(cls) -> _FittedModelReader:
        return _FittedModelReader(cls)


class CleanerModel(_FittedModel):
    """Model that applies repairs, drops incomplete rows and screened-out features, and collapses rare levels.

    Columns that are neither features nor the label pass through.
    """

    fitted_type = TableCleaner

    def _transform(self, dataset: DataFrame) -> DataFrame:
        roles = self.fitted.roles
        dropped_cols = self.fitted.screening.dropped
        passthrough_cols = [
            name
            for name in dataset.columns
            if name not in (*roles.features, roles.label, *dropped_cols)
        ]
        return self.fitted.transform(dataset, keep=passthrough_cols)


class Cleaner(Estimator, _HasRoles, DefaultParamsReadable, DefaultParamsWritable):
    """Estimator that fits a ``TableCleaner``. Each ``ScreeningThresholds`` field is a ``Param`` for grid search."""

    maxNullRatio = _make_param(
        "maxNullRatio", "the share of nulls above which a feature is dropped"
    )
    maxDistinctRatio = _make_param(
        "maxDistinctRatio", "the levels per row above which a categorical is dropped"
    )
    maxShare = _make_param(
        "maxShare", "the share of its top level above which a categorical is dropped"
    )
    minShare = _make_param(
        "minShare",
        "the share from which a level is kept, and which one level must reach",
    )
    coverage = _make_param(
        "coverage",
        "the share of the rows up to which the most frequent levels are kept",
    )
    repairs = _make_param("repairs", "the fills and synonyms to apply", dict)

    def __init__(
        self,
        roles: Roles | None = None,
        repairs: RepairRules | None = None,
        thresholds: ScreeningThresholds = DEFAULT_THRESHOLDS,
    ) -> None:
        super().__init__()
        self._set_roles(roles)
        self._set(repairs=asdict(repairs or RepairRules()))
        for param, value in zip(self._limit_params(), astuple(thresholds), strict=True):
            self.set(param, value)

    def _limit_params(self) -> list[Param]:
        return [
            self.maxNullRatio,
            self.maxDistinctRatio,
            self.maxShare,
            self.minShare,
            self.coverage,
        ]

    def _fit(self, dataset: DataFrame) -> CleanerModel:
        repairs = self.getOrDefault(self.repairs)
        thresholds = map(self.getOrDefault, self._limit_params())
        return CleanerModel(
            TableCleaner.fit(
                dataset,
                self._roles(),
                RepairRules(**repairs),
                ScreeningThresholds(*thresholds),
            )
        )


class EncoderModel(_FittedModel, HasFeaturesCol):
    """Model that adds the feature vector column."""

    fitted_type = FeatureEncoder

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.fitted.transform(dataset, self.getFeaturesCol())


class Encoder(
    Estimator, _HasRoles, HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Estimator that fits a ``FeatureEncoder``, skipping features dropped by earlier stages."""

    def __init__(
        self, roles: Roles | None = None, featuresCol: str = "features"
    ) -> None:
        super().__init__()
        self._set_roles(roles)
        self._set(featuresCol=featuresCol)

    def _fit(self, dataset: DataFrame) -> EncoderModel:
        roles = self._roles()
        available_roles = roles.without(set(roles.features) - set(dataset.columns))
        return self._copyValues(
            EncoderModel(FeatureEncoder.fit(dataset, available_roles))
        )
