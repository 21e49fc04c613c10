"""Control total checks that reconcile an output with its source before downstream use."""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallymill.functions.columns import Expr, alias_columns, quoted
from tallymill.functions.measures import money, total
from tallymill.operators.series import sum_by_keys

_OBSERVATION_TIMEOUT_SECONDS = 30


class ControlError(RuntimeError):
    """Raised when an output does not reconcile with its source."""


def compute_control_totals(
    rows: DataFrame, amount: Expr | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count`` and, if ``amount`` is given, its sum as ``control_total``."""
    amount_aggs = {} if amount is None else {"control_total": total(amount)}
    return rows.groupBy(*by).agg(*alias_columns(row_count="count(*)", **amount_aggs))


def compare_totals(
    source: DataFrame, output: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Sum both DataFrames' columns as ``source_<name>`` and ``output_<name>``; ``ties`` is true if all pairs match."""
    measures = [name for name in source.columns if name not in by]
    prefixed_dfs = [
        df.select(*by, *alias_columns(**{f"{side}_{name}": name for name in measures}))
        for side, df in (("source", source), ("output", output))
    ]
    all_match = " AND ".join(f"source_{name} = output_{name}" for name in measures)
    return sum_by_keys(by, *prefixed_dfs).select("*", *alias_columns(ties=all_match))


def require_tie(label: str, source: DataFrame, output: DataFrame) -> None:
    """Raise ``ControlError`` unless each column of ``source`` has the same sum in ``output``."""
    totals = compare_totals(source, output).first().asDict()
    if not totals.pop("ties"):
        raise ControlError(f"{label} does not tie to its source: {totals}")


def itemized(rows: DataFrame, by: Sequence[str] = (), **amounts: Expr) -> DataFrame:
    """Unpivot amounts to ``item`` (the ``by`` values), ``figure``, ``amount`` for ``require_itemized_totals_match``."""
    item_key = F.to_json(F.struct(*by)) if by else F.lit("")
    structs = [
        F.struct(alias_columns(figure=F.lit(name), amount=money(amount)))
        for name, amount in amounts.items()
    ]
    return rows.select(item_key.alias("item"), F.inline(F.array(*structs)))


def require_itemized_totals_match(
    controls: Mapping[str, tuple[DataFrame, DataFrame]],
) -> None:
    """Raise ``ControlError`` unless every ``itemized`` total matches in each labeled (source, output) pair.

    Comparing per item catches errors that would cancel out in a grand total. Amounts must match to 15 significant
    digits, the precision of a floating-point output.
    """
    labeled_dfs = [
        df.select(
            F.lit(label).alias("subject"), "figure", "item", F.col("amount").alias(side)
        )
        for label, pair in controls.items()
        for side, df in zip(("source", "output"), pair, strict=True)
    ]
    totals = sum_by_keys(["subject", "figure", "item"], *labeled_dfs)
    mismatches = totals.filter("abs(source - output) > abs(source) * 1e-15")
    mismatch_count, example = mismatches.agg(
        F.count("*"), F.min(F.to_json(F.struct("*")))
    ).first()
    if mismatch_count:
        raise ControlError(
            f"{mismatch_count} figures do not tie to their source, such as {example}"
        )


def require_empty(label: str, violations: DataFrame) -> None:
    """Raise ``ControlError`` if ``violations`` contains any rows."""
    row_count, example = violations.agg(
        F.count("*"), F.min(F.to_json(F.struct("*")))
    ).first()
    if row_count:
        raise ControlError(f"there are {row_count} {label}, such as {example}")


def checksum_aggregates(columns: Sequence[str]) -> list[Column]:
    """Return row count and order-independent checksum aggregates that detect missing, duplicate or modified rows."""
    return alias_columns(
        row_count="count(*)",
        checksum=f"nvl(sum(hash({', '.join(map(quoted, columns))})), 0)",
    )


class ObservedTotals:
    """Control totals collected by a Spark ``Observation`` during an action on ``rows``, avoiding an extra scan."""

    def __init__(self, source: DataFrame, aggregates: Sequence[Column]):
        self._source = source
        self._totals = aggregates
        self._observation = Observation()
        self.rows = source.observe(self._observation, *aggregates)

    def require_tie(self, label: str, output: DataFrame) -> None:
        """Raise ``ControlError`` unless ``output`` has the same totals as the source. Call this after the write.

        A stage retried after executor loss double-counts its rows in the observed metrics, so on a mismatch the
        source totals are recomputed before raising.
        """
        actual = self._counted(output)
        if actual != self._observed() and actual != (
            expected := self._counted(self._source)
        ):
            raise ControlError(
                f"{label} does not tie to its source: {actual} instead of {expected}"
            )

    def of_copy(self, output: DataFrame) -> ObservedTotals:
        """Observe the same aggregates on an output that will be read anyway."""
        return ObservedTotals(output, self._totals)

    def require_same(self, label: str, other: ObservedTotals) -> None:
        """Compare observed totals once both ``rows`` are consumed; use ``require_tie`` if missing or different."""
        observed = self._observed()
        if not observed or observed != other._observed():
            self.require_tie(label, other._source)

    def _counted(self, rows: DataFrame) -> dict:
        return rows.agg(*self._totals).first().asDict()

    def _observed(self) -> dict:
        """Return the observed totals, or ``{}`` if Spark dropped the listener event or the source was empty."""
        future = self._observation._jo.future()
        deadline = time.monotonic() + _OBSERVATION_TIMEOUT_SECONDS
        while not future.isCompleted() and time.monotonic() < deadline:
            time.sleep(0.05)
        return (
            self._observation.get
            if future.isCompleted() and self._observation._jo.getRow().length()
            else {}
        )
