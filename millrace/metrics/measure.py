"""Evaluate the measures of a metric view."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.dates import PERIODS
from millrace.functions.names import alias_expressions
from millrace.metrics.views import MetricView
from millrace.operators.combine import aggregate, union_by_name
from millrace.sources.schemas import Master, Tables


class UnknownFieldError(ValueError):
    """Raised when a requested measure or dimension is not defined for the metric view."""


def measure(
    tables: Tables,
    view: MetricView,
    measures: Mapping[str, str],
    by: Sequence[str] = (),
    where: str | Column | None = None,
    masters: Sequence[Master] | Mapping[Master, str | Column | None] = (),
    derived: Mapping[str, str] = PERIODS,
) -> DataFrame:
    """Evaluate named measures over the source rows matching ``where``, grouped by ``by``.

    ``measures`` maps output columns to measure names. ``by`` accepts the view's dimensions,
    attributes of ``masters`` and names of ``derived`` SQL expressions (by default week, month,
    quarter and year). Master tables are inner joined, so rows with unmatched keys are excluded.
    Pass ``masters`` as a mapping to also apply a filter to each master table.

    If the grain includes a master table's key, that join is deferred until after aggregation,
    which keeps the join small and avoids key skew.
    """
    agg_exprs = _get_measure_expressions(view, measures)
    filters = masters if isinstance(masters, Mapping) else dict.fromkeys(masters)
    _validate_names(
        view, "dimension", (master.key for master in filters), view.dimensions
    )
    master_by_attr = _resolve_attribute_masters(
        view, [name for name in by if name not in derived], [*filters]
    )

    def load_master(master: Master) -> DataFrame:
        attributes = [name for name, owner in master_by_attr.items() if owner == master]
        return _apply_filter(tables[master.table], filters[master]).select(
            master.key, *attributes
        )

    deferred = [master for master in filters if master.key in by]
    source_df = _apply_filter(tables[view.source], where)
    for master in filters:
        if master not in deferred:
            source_df = source_df.join(load_master(master), master.key)
    keys = {
        name: derived.get(name, name)
        for name in by
        if master_by_attr.get(name) not in deferred
    }
    result_df = aggregate(
        source_df, list(map(F.expr, alias_expressions(keys))), agg_exprs
    )
    for master in deferred:
        result_df = result_df.join(load_master(master), master.key)
    return result_df.select(*by, *measures) if deferred else result_df


def measure_at_grains(
    tables: Tables,
    view: MetricView,
    measures: Mapping[str, str],
    grains: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Evaluate measures overall and at several named grains, in one pass over the source.

    The ``grain`` column identifies each row's grain, and dimensions outside that grain are null.
    The grand total has grain 'all' and is returned even when the source is empty.
    """
    agg_exprs = _get_measure_expressions(view, measures)
    requested_dimensions = {name for grain in grains.values() for name in grain}
    _validate_names(view, "dimension", requested_dimensions, view.dimensions)
    dimensions = [name for name in view.dimensions if name in requested_dimensions]
    grains = {"all": (), **grains}

    def get_grouping_id(grain: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, name in enumerate(reversed(dimensions))
            if name not in grain
        )

    labels = (
        F.lit(x)
        for name, grain in grains.items()
        for x in (get_grouping_id(grain), name)
    )
    source_df = tables[view.source].selectExpr("*", "true AS _real")
    # Grouping sets return no rows on empty input. Add a placeholder row of nulls, which measures
    # ignore, to guarantee a grand total, then drop other groups containing only the placeholder.
    placeholder_df = source_df.sparkSession.sql("SELECT false AS _real")
    return (
        union_by_name([source_df, placeholder_df])
        .groupingSets([list(grain) for grain in grains.values()], *dimensions)
        .agg(
            F.create_map(*labels)[F.grouping_id()].alias("grain"),
            *map(F.expr, alias_expressions({**agg_exprs, "_has_rows": "any(_real)"})),
        )
        .filter("_has_rows OR grain = 'all'")
        .select("grain", *dimensions, *measures)
    )


def _get_measure_expressions(
    view: MetricView, measures: Mapping[str, str]
) -> dict[str, str]:
    _validate_names(view, "measure", measures.values(), view.measures)
    return {column: view.measures[name] for column, name in measures.items()}


def _resolve_attribute_masters(
    view: MetricView, by: Sequence[str], masters: Sequence[Master]
) -> dict[str, Master]:
    """Map each name in ``by`` that is not a view dimension to the first master that provides it."""
    master_by_attr = {
        name: master for master in reversed(masters) for name in master.attributes
    }
    _validate_names(view, "dimension", by, [*view.dimensions, *master_by_attr])
    return {name: master_by_attr[name] for name in by if name not in view.dimensions}


def _validate_names(
    view: MetricView,
    field_type: str,
    requested: Iterable[str],
    available: Iterable[str],
) -> None:
    if unknown := sorted(set(requested).difference(available)):
        raise UnknownFieldError(
            f"{view.name} has no {field_type} {unknown}; it has {sorted(available)}"
        )


def _apply_filter(df: DataFrame, condition: str | Column | None) -> DataFrame:
    return df if condition is None else df.filter(condition)
