"""Registry of all library queries by name, used by the command line.

A query is a public function in a package's ``queries`` module. It takes a session, a folder and any optional
arguments, and returns a DataFrame. The first line of its docstring is used as its description.
"""

from __future__ import annotations

import inspect
import typing
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from beanmart.dashboard import queries as dashboard
from beanmart.insights import queries as insights
from beanmart.jobs import queries as jobs
from beanmart.plans import queries as plans
from beanmart.quality import queries as quality
from beanmart.revisions import queries as revisions
from beanmart.sources import queries as sources

Query = Callable[..., DataFrame]

REPORTS: dict[str, Query] = {
    name: function
    for module in (jobs, plans, dashboard, insights, quality, sources, revisions)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

# Leading sort keys for ranking queries; a "-" prefix means descending. Other results are sorted by their columns.
DISPLAY_ORDER = {
    "warehouse_full_run": ["market_rank"],
    "revise_warehouse": ["market_rank"],
    "market_score": ["market_rank"],
    "size_versus_score": ["size_rank"],
    "score_history": ["-year", "market_rank"],
    "market_shortlist_tiers": ["tier", "market_rank"],
    "approx_market_score": ["-blend"],
    "all_time_ranks": ["volume_rank"],
    "market_concentration": ["position"],
    "country_options": ["position"],
    "growth_contribution": ["-change_kg"],
    "per_capita_headroom": ["-headroom_kg"],
    "revision_rank_impact": ["rank_after"],
    "consumption_per_capita": ["country_id", "year"],
}


def sort_for_display(query_name: str, df: DataFrame) -> DataFrame:
    """Sort a query result by its ``DISPLAY_ORDER`` keys, then by all columns from left to right, with nulls last."""
    keys = [*DISPLAY_ORDER.get(query_name, ()), *df.columns]
    return df.orderBy(
        *(
            desc_nulls_last(key[1:]) if key[0] == "-" else asc_nulls_last(key)
            for key in keys
        )
    )


def option_types(query: Query) -> dict[str, type]:
    """Map each optional parameter of a query to the type used to parse it."""
    hints = typing.get_type_hints(query)
    parameters = inspect.signature(query).parameters.values()
    names = [
        parameter.name
        for parameter in parameters
        if parameter.default is not parameter.empty
    ]
    return {name: hints[name] if hints[name] in (int, float) else str for name in names}


def parse_query_options(query: Query, options: Mapping[str, str]) -> dict[str, object]:
    """Convert string options to typed keyword arguments for a query."""
    types = option_types(query)
    if unknown := options.keys() - types.keys():
        raise ValueError(
            f"{query.__name__} has no options {sorted(unknown)}, only {list(types)}"
        )
    return {name: types[name](value) for name, value in options.items()}


def describe(query: Query) -> str:
    """Format a query's name, options and description as help text."""
    options = "".join(f" [{name}=...]" for name in option_types(query))
    return f"{query.__name__}{options}\n    {inspect.getdoc(query).splitlines()[0]}"
