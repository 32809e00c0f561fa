"""Withdrawal planning: how much ERP surplus to take out of each depot.

The routing (which depots serve which category and item type, in which order) is a
parameter, :data:`stockrecon.config.WITHDRAWAL_ROUTES`. Two readings of it exist:

* :func:`plan_withdrawals` follows the documented rule: the surplus is
  ``max(erp_total - wms_qty, 0)`` and each depot gives at most its positive stock.
* :func:`plan_withdrawals_as_coded` reproduces the legacy implementation, which applies
  the routing to the signed gap (``wms_qty - erp_total``) with no cap on the second
  depot. A real surplus then gives negative withdrawals. It is kept for parity checks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockrecon.config import CORRECTION_DEPOTS, WITHDRAWAL_ROUTES, Route

WITHDRAW_PREFIX = "withdraw_"


def withdraw_column(depot: str) -> str:
    return f"{WITHDRAW_PREFIX}{depot}"


def _stock(df: DataFrame, depot: str) -> Column:
    """Stock of ``depot``; a depot the reconciliation did not compare counts as 0."""
    name = f"stock_{depot}"
    return F.col(name) if name in df.columns else F.lit(0.0)


def route_applies(route: Route) -> Column:
    cond = F.col("category").isin(*route.categories)
    if route.item_types is not None:
        cond = cond & F.col("item_type").isin(*route.item_types)
    return cond


def _route_amounts(df: DataFrame, route: Route, as_coded: bool) -> dict[str, Column]:
    """Withdrawal per depot of one route, each depot taking what the previous left."""
    amounts: dict[str, Column] = {}
    if as_coded:
        need = F.col("gap")
    else:
        need = F.greatest(-F.col("gap"), F.lit(0.0))
    taken = F.lit(0.0)
    for i, depot in enumerate(route.depots):
        remaining = need - taken
        if as_coded:
            amount = F.least(remaining, _stock(df, depot)) if i == 0 \
                else F.greatest(remaining, F.lit(0.0))
        else:
            amount = F.least(remaining, F.greatest(_stock(df, depot), F.lit(0.0)))
        amounts[depot] = amount
        taken = taken + amount
    return amounts


def _routed(df: DataFrame, routes: tuple[Route, ...], depots: tuple[str, ...],
            as_coded: bool) -> DataFrame:
    per_route = [(route_applies(r), _route_amounts(df, r, as_coded)) for r in routes]
    cols = []
    for depot in depots:
        setters = [(cond, amounts[depot]) for cond, amounts in per_route if depot in amounts]
        if setters:
            expr = F.when(*setters[0])
            for cond, amount in setters[1:]:
                expr = expr.when(cond, amount)
            if not as_coded:
                expr = expr.otherwise(F.lit(0.0))
        else:
            expr = F.lit(None) if as_coded else F.lit(0.0)
        cols.append(expr.cast("double").alias(withdraw_column(depot)))
    total = reduce(lambda a, b: a + b,
                   [F.coalesce(F.col(withdraw_column(d)), F.lit(0.0)) for d in depots])
    return df.select("*", *cols).withColumn("withdraw_total", total)


def plan_withdrawals(reconciliation: DataFrame, routes: tuple[Route, ...] = WITHDRAWAL_ROUTES,
                     depots: tuple[str, ...] = CORRECTION_DEPOTS) -> DataFrame:
    """Surplus withdrawals per depot by the documented rule, with the balance afterwards.

    ``0 <= withdraw_d <= max(stock_d, 0)`` and ``withdraw_total <= max(-gap, 0)``.
    """
    planned = _routed(reconciliation, routes, depots, as_coded=False)
    return post_withdrawal_gap(planned)


def plan_withdrawals_as_coded(reconciliation: DataFrame,
                              routes: tuple[Route, ...] = WITHDRAWAL_ROUTES,
                              depots: tuple[str, ...] = CORRECTION_DEPOTS) -> DataFrame:
    """Withdrawals as the legacy code computes them from the signed gap; a depot no route
    sets is NULL and counts as 0 in the total."""
    return _routed(reconciliation, routes, depots, as_coded=True)


def post_withdrawal_gap(withdrawals: DataFrame) -> DataFrame:
    """ERP total and gap once the withdrawals are booked."""
    return (withdrawals
            .withColumn("erp_total_after", F.col("erp_total") - F.col("withdraw_total"))
            .withColumn("gap_after", F.col("wms_qty") - F.col("erp_total_after")))
