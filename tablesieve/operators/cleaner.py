"""Feature screening, value repair and rare-level collapsing as one reusable fit/transform step."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tablesieve.operators.collapsing import LevelCollapser, list_kept_levels
from tablesieve.operators.columns import Roles, drop_incomplete_rows, select_features
from tablesieve.operators.levels import value_counts
from tablesieve.operators.profiling import null_ratios
from tablesieve.operators.repairs import RepairRules
from tablesieve.operators.screening import DEFAULT_THRESHOLDS, ScreeningThresholds
from tablesieve.session import run_concurrently
from tablesieve.sources.filesystem import Location


@dataclass(frozen=True)
class ScreeningResult:
    """The input row count, each feature's null ratio, and the reason each dropped feature failed screening."""

    row_count: int
    null_ratios: Mapping[str, float]
    dropped: Mapping[str, str]


@dataclass(frozen=True)
class TableCleaner:
    """A fitted preprocessor that prepares a raw DataFrame for modelling."""

    roles: Roles
    repairs: RepairRules
    collapser: LevelCollapser
    screening: ScreeningResult | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        roles: Roles,
        repairs: RepairRules | None = None,
        thresholds: ScreeningThresholds = DEFAULT_THRESHOLDS,
        count_repaired: bool = False,
    ) -> "TableCleaner":
        """Screen the features and learn which levels to keep for those that pass, reading the data once.

        Statistics use the unrepaired values unless ``count_repaired`` is set. Levels of dropped columns
        are never stored, and only retained columns with many kept levels are counted a second time.
        """
        repairs = repairs or RepairRules()
        source_df = repairs.transform(df) if count_repaired else df
        categorical_stats, numeric_stats = run_concurrently(
            df.sparkSession,
            lambda: list_kept_levels(
                value_counts(source_df, roles.categorical), thresholds
            ),
            lambda: _screen_numerics(source_df, roles.numeric, thresholds),
        )
        stats_by_column = {
            row.column_name: row for row in (*categorical_stats, *numeric_stats)
        }
        feature_stats = [
            stats_by_column[name] for name in roles.features if name in stats_by_column
        ]
        screening = ScreeningResult(
            row_count=feature_stats[0].total_rows if feature_stats else 0,
            null_ratios={row.column_name: row.null_ratio for row in feature_stats},
            dropped={
                row.column_name: row.verdict
                for row in feature_stats
                if row.verdict != "kept"
            },
        )
        # Empty input has no levels to keep, so drop all categorical features in that case.
        retained_roles = roles.without(
            screening.dropped if feature_stats else roles.categorical
        )
        collapser = LevelCollapser.from_listing(
            categorical_stats,
            retained_roles.categorical,
            partial(value_counts, source_df),
            thresholds,
        )
        return cls(retained_roles, repairs, collapser, screening)

    @classmethod
    def fit_unscreened(
        cls,
        df: DataFrame,
        roles: Roles,
        repairs: RepairRules | None = None,
        thresholds: ScreeningThresholds = DEFAULT_THRESHOLDS,
    ) -> "TableCleaner":
        """Learn which levels to keep for preselected features, without dropping any feature."""
        return cls(
            roles,
            repairs or RepairRules(),
            LevelCollapser.fit(df, roles.categorical, thresholds),
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        """Repair categorical values and collapse rare levels, preserving all rows and columns."""
        return self.collapser.transform(self.repairs.transform(df))

    def transform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Drop incomplete rows and return the ``keep`` columns, the prepared features and the label, if present."""
        required_cols = [
            name
            for name in (*self.roles.numeric, self.roles.label)
            if name in df.columns
        ]
        complete_df = drop_incomplete_rows(self.repairs.transform(df), required_cols)
        return self.collapser.transform(select_features(complete_df, self.roles, keep))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save to a new directory. ``decisions.json`` is written last, so a partial save cannot be loaded."""
        directory = Location(spark, path)
        self.collapser.save(spark, (directory / "collapser").url)
        metadata = {
            "roles": self.roles,
            "repairs": self.repairs,
            "screening": self.screening,
        }
        (directory / "decisions.json").write_json(
            {name: value and asdict(value) for name, value in metadata.items()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TableCleaner":
        """Load a cleaner written by ``save``. The data it was fitted on is not required."""
        directory = Location(spark, path)
        metadata = (directory / "decisions.json").read_json()
        return cls(
            Roles(**metadata["roles"]),
            RepairRules(**metadata["repairs"]),
            LevelCollapser.load(spark, (directory / "collapser").url),
            metadata["screening"] and ScreeningResult(**metadata["screening"]),
        )


def screen_features(
    df: DataFrame,
    roles: Roles,
    repairs: RepairRules | None = None,
    thresholds: ScreeningThresholds = DEFAULT_THRESHOLDS,
) -> tuple[DataFrame, ScreeningResult]:
    """Fit and apply a ``TableCleaner``, returning the cleaned DataFrame and the screening result."""
    cleaner = TableCleaner.fit(df, roles, repairs, thresholds)
    return cleaner.transform(df), cleaner.screening


def _screen_numerics(
    df: DataFrame, cols: Sequence[str], thresholds: ScreeningThresholds
) -> list[Row]:
    if not cols:
        return []
    verdict = (
        F.when(thresholds.rules()["sparse"], "sparse")
        .otherwise("kept")
        .alias("verdict")
    )
    null_ratios_df = null_ratios(df, cols).where(F.col("row_count") > 0)
    return null_ratios_df.select(
        "column_name", F.col("row_count").alias("total_rows"), "null_ratio", verdict
    ).collect()
