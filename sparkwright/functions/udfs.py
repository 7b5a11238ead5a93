"""Extension points for caller-supplied Python logic, on the vectorised paths.

Built-in expressions stay the first choice; these helpers run user code over
Arrow batches (``pandas_udf``, ``mapInPandas``, ``applyInPandas``,
``applyInPandasWithState``), never row by row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from sparkwright.session import ship_package


def apply_to_columns(df: DataFrame, fn: Callable[[pd.Series], pd.Series], cols: Sequence[str],
                     return_type: str) -> DataFrame:
    """Apply one vectorised function to many columns, keeping names and column order."""
    ship_package(df.sparkSession)
    udf = F.pandas_udf(fn, return_type)
    return df.select(*[udf(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns])


def reduce_by_key_with(df: DataFrame, key: str, value: str, fn: Callable[[pd.Series], object],
                       value_type: str) -> DataFrame:
    """Per key, fold values with an associative and commutative ``fn(series) -> value``.

    Each partition first folds its own rows per key (``mapInPandas``), so only
    one partial value per key and partition is shuffled; the partials are then
    folded per key (``applyInPandas``).
    """
    ship_package(df.sparkSession)
    schema = f"{key} {dict(df.dtypes)[key]}, {value} {value_type}"

    def partial(batches):
        frames = list(batches)
        if not frames:
            return
        pdf = pd.concat(frames)
        yield pdf.groupby(key, dropna=False)[value].apply(fn).reset_index()

    def final(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({key: [pdf[key].iloc[0]], value: [fn(pdf[value])]})

    return df.select(key, value).mapInPandas(partial, schema).groupBy(key).applyInPandas(final, schema)


def generate_rows(df: DataFrame, fn: Callable[..., Iterable[tuple]], cols: Sequence[str], schema: str) -> DataFrame:
    """Every row of ``df`` beside each row that the generator ``fn(*values of cols)`` yields for it.

    A row for which it yields nothing is left out. ``fn`` runs as a table function, row by row.
    """
    ship_package(df.sparkSession)

    class Rows:
        def eval(self, *values):
            yield from fn(*values)

    return df.lateralJoin(F.udtf(Rows, returnType=schema)(*[F.col(c).outer() for c in cols]))


def update_state(stream: DataFrame, keys: Sequence[str], fn: Callable, schema: str, state_schema: str) -> DataFrame:
    """Keep a state per key and emit what the caller's function returns for the keys of each batch.

    ``fn(key, frames, state)`` gets the key's values, its new rows as an iterator of pandas
    frames and the last state as a tuple (None at first). It returns the new state and a
    pandas frame of result rows. Keys without new rows emit nothing.
    """
    ship_package(stream.sparkSession)

    def update(key, frames, state):
        new, rows = fn(key, frames, state.get if state.exists else None)
        state.update(new)
        yield rows

    return stream.groupBy(*keys).applyInPandasWithState(
        update, schema, state_schema, "update", GroupStateTimeout.NoTimeout)


def running_counts_with_state(words: DataFrame, word_col: str = "word") -> DataFrame:
    """Running count per word; every trigger emits the new totals of the words seen in it."""

    def count(key, frames, state):
        total = (state[0] if state else 0) + sum(map(len, frames))
        return (total,), pd.DataFrame({word_col: [key[0]], "count": [total]})

    return update_state(words, [word_col], count, f"{word_col} string, count long", "count long")
