"""As-of joins: match each left row to the nearest right row in time for the same symbol, without a range join.

Both sides are unioned into one sorted timeline per symbol, and the right rows are propagated with a running max or min.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, unix_micros

from tapemill.operators.ordered import OrderedGroups, running_max, running_min


def asof_join(
    left_df: DataFrame,
    left_time: Column | str,
    right_df: DataFrame,
    right_time: str,
    output_col: str,
    forward: bool = False,
) -> DataFrame:
    """Add the struct ``output_col`` with the symbol's last right row at or before ``left_time``, or null if none.

    With ``forward``, match the first right row at or after ``left_time`` instead. Both sides need ``symbol`` and
    ``seq``; ties between right rows with the same timestamp are broken by ``seq``.
    """
    direction, running_agg = (-1, running_min) if forward else (1, running_max)

    def to_timeline(
        df: DataFrame, time_col: Column | str, is_left: bool, payload: Column
    ) -> DataFrame:
        sort_cols = (
            (unix_micros(time_col) * direction).alias("_at"),
            lit(is_left).alias("_is_row"),
            col("seq").alias("_seq"),
        )
        return df.select("symbol", *sort_cols, payload)

    value_cols = [
        column
        for column in right_df.columns
        if column not in ("symbol", right_time, "seq")
    ]
    timeline_df = to_timeline(
        right_df,
        right_time,
        False,
        struct(right_time, "seq", *value_cols).alias("_fact"),
    ).unionByName(
        to_timeline(
            left_df,
            left_time,
            True,
            struct(*left_df.drop("symbol").columns).alias("_row"),
        ),
        allowMissingColumns=True,
    )
    filled = OrderedGroups.of(
        timeline_df, ["symbol"], ["_at", "_is_row", "_seq"]
    ).running(**{output_col: running_agg("_fact")})
    return filled.rows.filter("_is_row").select("symbol", "_row.*", output_col)
