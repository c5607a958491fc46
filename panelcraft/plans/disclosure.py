"""Counts made safe to publish: small ones hidden, and others so that totals do not give them away.

A state's counts of a year form a table of districts by ethnicity with sums for every row and
column. Take rows and columns as points and every hidden value as a line between its row and
its column: a hidden value can be worked out from the published ones exactly if its line is
the only connection between two parts of this graph. Protective values close circles through
the small ones, by ways that hide little; those that are not needed are published again.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft import config
from panelcraft.functions import nan_to_null
from panelcraft.plans.districts import current_cells

SMALL_BELOW = 5
TABLE = ("state", "year")
_TOTAL = config.TOTAL_ETHNICITY_LABEL

Cell = tuple[int, int]


def cheapest_way(values: np.ndarray, hidden: np.ndarray, without: Cell) -> list[Cell] | None:
    """Cells that connect the row and column of ``without`` some other way. Hidden cells are
    free, others cost their value and a little more; None if there is no way."""
    rows, columns = values.shape
    costs = np.where(hidden, 0.0, 1.0 + values)
    costs[without] = np.inf
    best, came, open_ = np.full(rows + columns, np.inf), np.full(rows + columns, -1), np.ones(columns, bool)
    # A way goes from column to column; all rows and columns next to one are weighed at once.
    best[rows:] = costs[without[0]]
    came[rows:] = without[0]
    best[without[0]] = 0.0
    while open_.any():
        column = int(np.where(open_, best[rows:], np.inf).argmin())
        if not np.isfinite(best[rows + column]):
            return None
        if column == without[1]:
            break
        open_[column] = False
        through = best[rows + column] + costs[:, column]
        nearer = np.flatnonzero(through < best[:rows])
        best[nearer], came[nearer] = through[nearer], rows + column
        if len(nearer):
            onward = through[nearer, None] + costs[nearer]
            least = onward.argmin(axis=0)
            value = onward[least, np.arange(columns)]
            better = np.flatnonzero((value < best[rows:]) & open_)
            best[rows + better], came[rows + better] = value[better], nearer[least[better]]
    way, at = [], rows + without[1]
    while at != without[0]:
        back = int(came[at])
        way.append((min(at, back), max(at, back) - rows))
        at = back
    return way


def _pair_up(values: np.ndarray, hidden: np.ndarray) -> None:
    """Hide a second cell in each row that hides only one: the least among the columns that
    other rows connect with it. Such a cell is needed for good, as a lone one follows from its row."""
    columns = hidden.shape[1]
    patterns = np.unique(hidden[hidden.sum(axis=1) > 1], axis=0).astype(np.int64)
    reach = np.minimum(patterns.T @ patterns + np.eye(columns, dtype=np.int64), 1)
    for _ in range(columns.bit_length()):
        reach = np.minimum(reach @ reach, 1)
    lone = np.flatnonzero(hidden.sum(axis=1) == 1)
    own = hidden[lone].argmax(axis=1)
    cost = np.where(reach[own].astype(bool) & ~hidden[lone], values[lone], np.inf)
    if len(lone):
        least = cost.argmin(axis=1)
        found = np.isfinite(cost[np.arange(len(lone)), least])
        hidden[lone[found], least[found]] = True


def exposed_cells(hidden: np.ndarray) -> list[Cell]:
    """Hidden cells that follow from the published ones: lines that close no circle."""
    rows, columns = hidden.shape
    lines: list[list[int]] = [[] for _ in range(rows + columns)]
    for r, c in np.argwhere(hidden).tolist():
        lines[r].append(rows + c)
        lines[rows + c].append(r)
    order, first, found = [0] * len(lines), [0] * len(lines), []
    reached = 0
    for start in range(rows, rows + columns):
        if order[start]:
            continue
        reached += 1
        order[start] = first[start] = reached
        way = [(start, -1, iter(lines[start]))]
        while way:
            at, back, left = way[-1]
            to = next(left, None)
            if to is None:
                way.pop()
                if way:
                    first[back] = min(first[back], first[at])
                    if first[at] > order[back]:
                        found.append((min(at, back), max(at, back) - rows))
            elif not order[to]:
                reached += 1
                order[to] = first[to] = reached
                way.append((to, at, iter(lines[to])))
            elif to != back:
                first[at] = min(first[at], order[to])
    return found


def protective_cells(values: list[list[float]] | np.ndarray, small: set[Cell]) -> set[Cell]:
    """Further cells to hide so that no small one can be worked out, none of them needlessly.

    ``values`` includes the sums as last row and column. Most rows need one cell more at most,
    found for all of them at once. The ways looked for one by one are as few as the columns, so
    the work grows with the number of rows.
    """
    values = np.asarray(values, float)
    hidden = np.zeros(values.shape, bool)
    hidden[tuple(np.array(sorted(small), np.int64).reshape(-1, 2).T)] = True
    is_small = hidden.copy()
    while True:
        _pair_up(values, hidden)
        exposed = [cell for cell in exposed_cells(hidden) if is_small[cell]]
        way = next(filter(None, (cheapest_way(values, hidden, cell) for cell in sorted(exposed))), None)
        if way is None:
            break
        hidden[tuple(np.array(way).T)] = True
    added = hidden & ~is_small
    paired = (hidden.sum(axis=1) == 2) & is_small.any(axis=1)
    for r, c in sorted(np.argwhere(added & ~paired[:, None]).tolist(), key=lambda rc: (-values[rc[0], rc[1]], rc)):
        hidden[r, c] = False
        if any(is_small[cell] for cell in exposed_cells(hidden)):
            hidden[r, c] = True
    return set(map(tuple, np.argwhere(hidden & ~is_small).tolist()))


def protect_table(cells: pd.DataFrame, small_below: int = SMALL_BELOW) -> pd.DataFrame:
    """One state and year with its sums; ``cells`` has state, year, district, ethnicity and value."""
    district, districts = pd.factorize(cells["district"], sort=True)
    group, groups = pd.factorize(cells["ethnicity"], sort=True)
    values = np.zeros((len(districts) + 1, len(groups) + 1))
    values[district, group] = cells["value"].fillna(0.0)
    values[:-1, -1] = values[:-1, :-1].sum(axis=1)
    values[-1] = values[:-1].sum(axis=0)
    is_small = (values > 0) & (values < small_below)
    status = np.where(is_small, "small", "published").astype(object)
    for cell in protective_cells(values, set(map(tuple, np.argwhere(is_small).tolist()))):
        status[cell] = "protective"
    out = pd.DataFrame({"district": np.repeat([*districts, None], values.shape[1]), "ethnicity": np.tile([*groups, _TOTAL], values.shape[0])})
    out["live_births"] = np.where(status == "published", values, np.nan).ravel()
    out["status"] = status.ravel()
    for column in reversed(TABLE):
        out.insert(0, column, cells[column].iloc[0])
    return out


def disclosure_suppression(births: DataFrame, aliases: DataFrame, small_below: int = SMALL_BELOW) -> DataFrame:
    """Births per district and ethnicity with their sums; ``status`` is small, protective or
    published, and only published values are given.

    A table covers one state and year, so its size is the number of that state's districts.
    """
    known = births.where("state IS NOT NULL AND district IS NOT NULL")
    cells = current_cells(known, "abs", aliases, detail=("ethnicity",)).where(F.col("sex") == config.BOTH)
    cells = cells.where(F.col("ethnicity") != _TOTAL).groupBy(*TABLE, "district", "ethnicity").agg(F.sum("value").alias("value"))
    schema = "state string, year int, district string, ethnicity string, live_births double, status string"
    found = cells.groupBy(*TABLE).applyInPandas(lambda table: protect_table(table, small_below), schema)
    return found.withColumn("live_births", nan_to_null(F.col("live_births")))
