"""District cells adjusted until they add up to the published totals (iterative proportional fitting)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft import config
from panelcraft.plans.districts import current_cells

TABLE = ("state", "district", "year")
TOLERANCE = 0.00001
MAX_ROUNDS = 20_000
SEXES = (config.MALE, config.FEMALE, config.BOTH)
_TOTAL = config.TOTAL_AGE_LABEL


def fit(start: np.ndarray, totals: list[np.ndarray], tolerance: float = TOLERANCE, max_rounds: int = MAX_ROUNDS) -> np.ndarray | None:
    """``start`` times one factor per label of each dimension, so that the sums along every
    dimension equal ``totals``; None if no factors do.

    Each round scales one dimension after the other. The distance to the totals shrinks
    steadily where factors exist; a total above 0 over cells that are all 0 ends it at once.
    """
    cells = start.astype(float)
    axes = [tuple(a for a in range(start.ndim) if a != d) for d in range(start.ndim)]
    if any(((start.sum(axis=axes[d]) == 0) & (totals[d] > tolerance)).any() for d in range(start.ndim)):
        return None
    for _ in range(max_rounds):
        for d, total in enumerate(totals):
            now = cells.sum(axis=axes[d], keepdims=True)
            wanted = total.reshape(now.shape)
            cells = cells * np.divide(wanted, now, out=np.zeros_like(now), where=now > 0)
        if max(np.abs(cells.sum(axis=axes[d]) - totals[d]).max() for d in range(start.ndim)) <= tolerance / 10:
            return cells
    worst = max(np.abs(cells.sum(axis=axes[d]) - totals[d]).max() for d in range(start.ndim))
    return cells if worst <= tolerance else None


def rake(published: np.ndarray) -> tuple[np.ndarray, np.ndarray, bool]:
    """Start values, adjusted values and whether the totals are met, for one table.

    ``published`` has the figures by sex, age and ethnicity, NaN where missing. The last place
    along each dimension is that of its total.
    """
    start = published[:-1, :-1, :-1].copy()
    known = np.nan_to_num(start)
    grand = known.sum() if np.isnan(published[-1, -1, -1]) else published[-1, -1, -1]
    totals = []
    for d, given in enumerate((published[:-1, -1, -1], published[-1, :-1, -1], published[-1, -1, :-1])):
        total = np.where(np.isnan(given), known.sum(axis=tuple(a for a in range(3) if a != d)), given)
        whole = total.sum()
        totals.append(total * (grand / whole) if whole else total)
    if np.isnan(start).any():
        expected = totals[0][:, None, None] * totals[1][:, None] * totals[2] / grand**2 if grand else np.zeros(start.shape)
        start = np.where(np.isnan(start), expected, start)
    if not grand:
        return start, np.zeros(start.shape), True
    fitted = None if any(abs(t.sum() - grand) > TOLERANCE for t in totals) else fit(start, totals)
    return start, start if fitted is None else fitted, fitted is not None


def rake_table(values: dict[tuple[str, str, str], float], ages: list[str], ethnicities: list[str]) -> tuple[np.ndarray, np.ndarray, bool]:
    """``rake`` for published cells and totals by (sex, age, ethnicity); absent ones are missing."""
    labels = (SEXES, [*ages, _TOTAL], [*ethnicities, _TOTAL])
    return rake(np.array([[[values.get((s, a, e), np.nan) for e in labels[2]] for a in labels[1]] for s in labels[0]], float))


def _numbered(labels: pa.Array, last: str, first: tuple[str, ...] = ()) -> tuple[np.ndarray, pa.Array]:
    """Each label's number in sorted order after those in ``first``, with ``last`` at the end, and the labels by number."""
    coded = labels.dictionary_encode()
    own = coded.dictionary.to_pylist()
    names = [*first, *sorted({*own} - {*first, last}), last]
    place = {name: i for i, name in enumerate(names)}
    return np.array([place[name] for name in own], np.int64)[coded.indices.to_numpy()], pa.array(names, pa.string())


def _rake_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All cells of each table, raked. The tables of a batch share one numbering of their labels."""
    for batch in batches:
        if not len(batch):
            continue
        cells = batch["cells"]
        ends = np.cumsum(cells.value_lengths().to_numpy())
        sex, age, ethnicity, value = cells.flatten().flatten()
        sexes, sex_names = _numbered(sex, SEXES[-1], SEXES[:-1])
        ages, age_names = _numbered(age, _TOTAL)
        groups, group_names = _numbered(ethnicity, _TOTAL)
        values = value.to_numpy(zero_copy_only=False)
        found = []
        for low, high in zip([0, *ends[:-1]], ends):
            a, g = ages[low:high], groups[low:high]
            own = [np.flatnonzero(np.bincount(codes, minlength=len(names))[:-1]) for codes, names in ((a, age_names), (g, group_names))]
            published = np.full((len(SEXES), len(own[0]) + 1, len(own[1]) + 1), np.nan)
            published[sexes[low:high], np.searchsorted(own[0], a), np.searchsorted(own[1], g)] = values[low:high]
            start, fitted, met = rake(published)
            places = np.indices(start.shape).reshape(3, -1)
            found.append((places[0], own[0][places[1]], own[1][places[2]], start.ravel(), fitted.ravel(), np.full(start.size, met)))
        table = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
        s, a, g, start, fitted, met = map(np.concatenate, zip(*found))
        labels = {"sex": sex_names.take(pa.array(s)), "age": age_names.take(pa.array(a)), "ethnicity": group_names.take(pa.array(g))}
        place = {c: batch[c].take(pa.array(table)) for c in TABLE}
        yield pa.RecordBatch.from_pydict(place | labels | {"start": start, "population": fitted, "met": met})


def cell_raking(pop: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every cell of a district and year by sex, age and ethnicity: its ``start`` and the
    ``population`` that meets the published totals, or ``met`` false where nothing can.

    A table has as many cells as there are labels, whatever the size of the data, so each is
    fitted within a task.
    """
    known = pop.where("state IS NOT NULL AND district IS NOT NULL")
    cells = current_cells(known, "population", aliases, detail=("age", "ethnicity"))
    cells = cells.where(F.col("sex").isin(*SEXES) & F.col("age").isNotNull() & F.col("ethnicity").isNotNull())
    yearly = cells.groupBy(*TABLE, "sex", "age", "ethnicity").agg(F.sum("value").alias("value"))
    tables = yearly.groupBy(*TABLE).agg(F.collect_list(F.struct("sex", "age", "ethnicity", "value")).alias("cells"))
    columns = "state string, district string, year int, sex string, age string, ethnicity string, start double, population double, met boolean"
    return tables.mapInArrow(_rake_tables, columns)


def unmet_tables(raked: DataFrame) -> DataFrame:
    """Districts and years whose totals cannot be met."""
    return raked.where("NOT met").select(*TABLE).distinct()
