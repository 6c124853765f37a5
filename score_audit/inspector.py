"""A bound scored table with one method per analysis.

``ScoredTable`` is immutable: a new threshold gives a new object, and every method starts
from the original input, so re-tagging never stacks columns. Every method returns a
DataFrame. Some run jobs when called: histories and ranked curves first write small tables
(or sorted copies) to the session's checkpoint folder. No rows reach Spark's driver program.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from score_audit.functions.outcomes import ERROR_KINDS
from score_audit.operators import backtest, calibration, context, curves, drift, entities, episodes, margins, metrics, sweeps
from score_audit.operators.outcomes import classify_outcomes, highlight_errors, misclassified_rows, rows_by_outcome
from score_audit.roles import Roles, bind_scored_table
from score_audit.sources.sinks import export_csv


class ScoredTable:
    """A table of labelled, scored rows bound to its column roles and a threshold."""

    def __init__(self, data: DataFrame, roles: Roles):
        self._data = data
        self._roles = roles

    @classmethod
    def bind(
        cls,
        df: DataFrame,
        user_id_col: str = "user_id",
        price_col: str = "price",
        datetime_col: str = "use_dt",
        prob_col: str = "probability",
        label_col: str = "label",
        threshold: float = 0.5,
        order_keys: tuple[str, ...] = ("txn_id", "ingest_ts"),
    ) -> ScoredTable:
        """Check the roles against the table's schema and bind them."""
        data, roles = bind_scored_table(df, user_id_col, price_col, datetime_col, prob_col, label_col, threshold, order_keys)
        return cls(data, roles)

    @property
    def data(self) -> DataFrame:
        """The bound input, unchanged (a boolean label as 0/1)."""
        return self._data

    @property
    def roles(self) -> Roles:
        return self._roles

    @property
    def threshold(self) -> float:
        return self._roles.threshold

    def with_threshold(self, threshold: float) -> ScoredTable:
        """The same table at another threshold."""
        return ScoredTable(self._data, self._roles.with_threshold(threshold))

    def classified(self) -> DataFrame:
        """Input plus predicted_label and classification_type."""
        return classify_outcomes(self._data, self._roles)

    def misclassified(self) -> DataFrame:
        return misclassified_rows(self.classified())

    def rows_of(self, kind: str) -> DataFrame:
        return rows_by_outcome(self.classified(), kind)

    def highlighted(self) -> DataFrame:
        return highlight_errors(self.classified())

    def outcome_counts(self) -> DataFrame:
        return metrics.outcome_counts(self.classified())

    def precision_recall(self) -> DataFrame:
        return metrics.precision_recall(self.classified())

    def confusion_report(self) -> DataFrame:
        return metrics.confusion_report(self.classified())

    def error_entities(self, kinds: Sequence[str] = ERROR_KINDS) -> DataFrame:
        return entities.error_entities(self.classified(), self._roles, kinds)

    def error_histories(self, kinds: Sequence[str] = ("FN",)) -> DataFrame:
        return entities.error_histories(self.classified(), self._roles, kinds)

    def error_histories_at_thresholds(self, thresholds: Sequence[float]) -> DataFrame:
        """Whole histories of the users missed at each threshold, for picking one of both."""
        return sweeps.error_histories_at_thresholds(self._data, self._roles, thresholds)

    def fraud_episodes(self, gap_hours: int = episodes.GAP_HOURS) -> DataFrame:
        return episodes.fraud_episodes(self.classified(), self._roles, gap_hours)

    def error_context(self, shop: str = "shop_id") -> DataFrame:
        """Each misclassified row beside what the same user had before. The first order key
        must name a row; remove repeated deliveries first."""
        return context.error_context(self.classified(), self._roles, self._roles.order_keys[0], shop)

    def entity_history(self, entity_id: str) -> DataFrame:
        return entities.entity_history(self.classified(), self._roles, entity_id)

    def history_extents(self) -> DataFrame:
        return entities.history_extents(self._data, self._roles)

    def history_segments(self) -> DataFrame:
        return entities.history_segments(self._data, self._roles)

    def threshold_sweep(self, thresholds: Sequence[float]) -> DataFrame:
        return sweeps.threshold_sweep(self._data, self._roles, thresholds)

    def recall_precision_margins(self, thresholds: Sequence[float]) -> DataFrame:
        return margins.recall_precision_margins(self._data, self._roles, thresholds)

    def threshold_backtest(self, target_recall: float = 0.9) -> DataFrame:
        return backtest.threshold_backtest(self._data, self._roles, target_recall)

    def score_drift(self) -> DataFrame:
        return drift.score_drift(self._data, self._roles)

    def recalibrated(self) -> DataFrame:
        """Every row with the probability that its score has stood for in this table."""
        return calibration.recalibrate(self._data, calibration.fit_calibration(self._data, self._roles), self._roles)

    def error_entities_sweep(self, thresholds: Sequence[float]) -> DataFrame:
        return sweeps.error_entities_sweep(self._data, self._roles, thresholds)

    def pr_curve(self, decimal_places: int = 3) -> DataFrame:
        return curves.pr_curve(self._data, self._roles, decimal_places)

    def pr_curve_points(self, decimal_places: int = 3) -> DataFrame:
        """The curve's point for every row, ties included."""
        return curves.pr_curve_points(self._data, self._roles, decimal_places, self._roles.order_keys[0])

    def pr_curve_ranked(self, decimal_places: int = 3) -> DataFrame:
        return curves.pr_curve_ranked(self._data, self._roles, decimal_places, self._roles.order_keys[0])

    def export_history_csv(self, entity_id: str, path: str) -> bool:
        """Write one user's classified history as CSV; False when the user has no rows."""
        return export_csv(self.entity_history(entity_id), path, single_file=True)
