"""As-of (point-in-time) join: look up the state of each row's key on a given date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrhouse.functions.columns import quoted
from attrhouse.operators.frames import union_all
from attrhouse.operators.sizing import repartition_by_input_size
from attrhouse.operators.skew import HotKeys

# The date column of a change table.
CHANGE_DATE_COLUMN = "change_dt"


def as_of_join(
    df: DataFrame,
    as_of_date: Column,
    join_keys: Sequence[str],
    *change_dfs: DataFrame,
    hot: HotKeys | None = None,
    forward: bool = False,
) -> DataFrame:
    """Join each row to its key's latest change on or before ``as_of_date`` in every change table.

    Rows and changes are unioned and sorted, then each state is forward-filled. This takes one
    shuffle for any number of change tables and, unlike a range join, never matches a row to more
    than one change per table.

    Args:
        df: The left side of the join. Rows with a null key or date match nothing.
        as_of_date: The lookup date for each row.
        join_keys: The key columns shared by ``df`` and the change tables.
        change_dfs: Tables with the join keys, ``change_dt`` and one state column, unique per key
            and date. The state column keeps its name in the output; a null state counts as a change.
        hot: The hot keys of ``df``. Needed unless ``df`` is also unique per key and date.
        forward: Match the earliest change on or after ``as_of_date`` instead.
    """
    state_cols = [_get_state_column(change_df, join_keys) for change_df in change_dfs]
    right_df = union_all(
        (
            change_df.dropna(subset=[*join_keys, CHANGE_DATE_COLUMN]).withColumn(
                name, F.struct(name)
            )
            for change_df, name in zip(change_dfs, state_cols)
        ),
        fill_missing=True,
    )
    left_df = df.withColumns({CHANGE_DATE_COLUMN: as_of_date, "_asked": F.lit(True)})
    if hot:
        left_df, right_df, join_keys = (
            hot.scatter(left_df),
            hot.replicate(right_df),
            hot.salted_keys,
        )

    date_order = (
        F.desc_nulls_first(CHANGE_DATE_COLUMN)
        if forward
        else F.asc_nulls_first(CHANGE_DATE_COLUMN)
    )
    window = (
        Window.partitionBy(*join_keys)
        .orderBy(date_order, F.asc_nulls_first("_asked"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled_states = {
        name: F.last(name, ignorenulls=True).over(window)[name] for name in state_cols
    }
    timeline_df = repartition_by_input_size(
        union_all([left_df, right_df], fill_missing=True), join_keys
    )
    joined_df = timeline_df.withColumns(filled_states).where("_asked")
    return joined_df.select(*map(quoted, df.columns), *state_cols)


def _get_state_column(change_df: DataFrame, join_keys: Sequence[str]) -> str:
    state_cols = [
        name
        for name in change_df.columns
        if name not in (*join_keys, CHANGE_DATE_COLUMN)
    ]
    if len(state_cols) != 1:
        raise ValueError(
            f"A change table needs exactly one state column, not {state_cols}"
        )
    return state_cols[0]
