"""Aggregates with a user's accumulator, combined in each task before the shuffle.

An accumulator is anything with four methods, as for aggregates that Spark has no
function for: ``create()`` gives an empty state, ``add(state, rows)`` takes rows in (a pandas
frame, so it can work on whole columns), ``merge(a, b)`` joins two states, and
``result(state)`` gives the values to return.  A key of any size moves one state for each task.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Iterator
from typing import Any, Protocol

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# These functions run in Python workers; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATES = 100_000         # states that a task holds before it passes them on


class Accumulator(Protocol):
    def create(self) -> Any: ...

    def add(self, state: Any, rows: pd.DataFrame) -> Any: ...

    def merge(self, a: Any, b: Any) -> Any: ...

    def result(self, state: Any) -> tuple: ...


def partial_states(df: DataFrame, keys: list[str], accumulator: Accumulator) -> DataFrame:
    """``keys`` and ``state``: what each task makes of its rows of each key.

    The accumulator's module travels with the tasks, so it need not be installed there."""
    module = sys.modules[type(accumulator).__module__]
    if module.__name__ != "__main__":
        cloudpickle.register_pickle_by_value(module)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states: dict[tuple, Any] = {}
        for batch in batches:
            for key, rows in batch.groupby(keys, sort=False, dropna=False):
                key = tuple(None if pd.isna(k) else k for k in key)
                states[key] = accumulator.add(states[key] if key in states else accumulator.create(), rows)
            if len(states) > STATES:
                yield _frame(states, keys)
                states = {}
        yield _frame(states, keys)

    return df.mapInPandas(run, df.select(*keys).schema.add("state", "binary"))


def _rows(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    """Numbers keep their type beside nulls, and times become times."""
    return pd.DataFrame(rows, columns=columns, dtype=object).infer_objects()


def _frame(states: dict[tuple, Any], keys: list[str]) -> pd.DataFrame:
    out = _rows(list(states), keys)
    out["state"] = [pickle.dumps(s) for s in states.values()]
    return out


def accumulate(df: DataFrame, keys: list[str], accumulator: Accumulator, returns: str) -> DataFrame:
    """One row for each distinct ``keys`` of ``df``: the keys and the accumulator's
    result, whose columns ``returns`` names with their types.

    Null keys form a group.  ``merge`` may get its states in any order.
    """
    schema = T.StructType(df.select(*keys).schema.fields + T.StructType.fromDDL(returns).fields)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, state = None, None
        for batch in batches:
            done = []
            for *key, part in batch.itertuples(index=False, name=None):
                key, part = tuple(None if pd.isna(k) else k for k in key), pickle.loads(part)
                if key == held:
                    state = accumulator.merge(state, part)
                    continue
                if held is not None:
                    done.append((*held, *accumulator.result(state)))
                held, state = key, part
            yield _rows(done, schema.names)
        if held is not None:
            yield _rows([(*held, *accumulator.result(state))], schema.names)

    return partial_states(df, keys, accumulator).repartition(*keys).sortWithinPartitions(*keys) \
        .mapInPandas(run, schema)
