"""Reassemble multiline CSV records from lines that Spark reads in byte-range splits.

A task that starts in the middle of a file cannot know whether it is inside a quoted field. Each
line's ending quote state is therefore computed for both starting states, and these transitions are
composed within each split. A second pass over one summary row per split then resolves the actual
starting state of every split in the file.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by

from cinelake.functions.sql import quote
from cinelake.sources.storage import with_join_hint, materialize

# A quote character opens quoting only at the start of a field or as the second of a doubled quote.
_ENDS_IN_QUOTES_PATTERN = quote(
    r'\A(?:(?<![^,"])"[^"]*+"|[^"]++|(?<=[^,"])"++)*+"[^"]*+\z'
)
_FILE_NAME_EXPR = "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"
_SPLIT_KEYS = ["file_name", "split"]
_QUOTE_STATES = ("outside", "inside")


def read_lines(reader, path: str) -> DataFrame:
    """Read ``(file_name, split, line)`` with a batch or stream reader, in order within a split."""
    lines_df = reader.option("lineSep", "\n").text(path)
    return lines_df.selectExpr(
        _FILE_NAME_EXPR, "_metadata.file_block_start AS split", "value AS line"
    )


def assemble_records(lines_df: DataFrame) -> DataFrame:
    """Assemble lines into ``(file_name, record_pos, record)`` rows.

    The header is at position 0, and blank lines between records are dropped.
    """
    transitions_df = lines_df.selectExpr(
        "*",
        "monotonically_increasing_id() AS line_no",
        f"line RLIKE {_ENDS_IN_QUOTES_PATTERN} AS outside",
        f"""('"' || line) RLIKE {_ENDS_IN_QUOTES_PATTERN} AS inside""",
    )
    running_window = (
        "OVER (PARTITION BY file_name, split ORDER BY line_no ROWS UNBOUNDED PRECEDING)"
    )
    lag_window = "OVER (PARTITION BY file_name, split ORDER BY line_no)"
    is_non_blank = r"line NOT IN ('', '\r')"
    line_states_df = materialize(
        _accumulate_quote_state(transitions_df, running_window).selectExpr(
            "*",
            *(
                f"count_if(NOT {state} AND {is_non_blank}) {running_window} AS n_{state}"
                for state in _QUOTE_STATES
            ),
            *(
                f"lag({state}, 1, {state == 'inside'}) {lag_window} AS was_{state}"
                for state in _QUOTE_STATES
            ),
        )
    )
    fragments_df = line_states_df.join(
        with_join_hint(materialize(_compute_split_start_states(line_states_df))),
        _SPLIT_KEYS,
    ).selectExpr(
        "file_name",
        "struct(split, line_no, line) AS part",
        "line",
        "if(starts_inside, inside, outside) AS goes_on",
        "goes_on OR if(starts_inside, was_inside, was_outside) AS is_partial",
        "n_before + if(starts_inside, n_inside, n_outside) - if(goes_on, 0, 1) AS record_pos",
    )
    single_line_df = fragments_df.filter(f"NOT is_partial AND {is_non_blank}").select(
        "file_name", "record_pos", "line"
    )
    multiline_df = (
        fragments_df.filter("is_partial")
        .groupBy("file_name", "record_pos")
        .agg(expr(r"array_join(sort_array(collect_list(part)).line, '\n') AS line"))
    )
    record_expr = (
        r"if(endswith(line, '\r'), left(line, length(line) - 1), line) AS record"
    )
    return single_line_df.union(multiline_df).selectExpr(
        "file_name", "record_pos", record_expr
    )


def _accumulate_quote_state(transitions_df: DataFrame, window: str) -> DataFrame:
    """Replace per-row quote state transitions with the cumulative state over ``window``.

    ``outside`` and ``inside`` hold whether a row ends in quotes, given that starting state. Each
    transition preserves the state, toggles it, or resets it to a constant. The cumulative state is
    therefore the value of the last reset, inverted if an odd number of toggles followed it.
    """
    parity_df = transitions_df.selectExpr(
        "*", f"count_if(outside AND NOT inside) {window} % 2 = 1 AS odd"
    )
    last_reset_expr = (
        f"last(if(outside = inside, outside != odd, NULL), true) {window} AS last_set"
    )
    state_cols = {
        state: expr(f"coalesce(last_set, {state == 'inside'}) != odd")
        for state in _QUOTE_STATES
    }
    return (
        parity_df.selectExpr("*", last_reset_expr)
        .withColumns(state_cols)
        .drop("odd", "last_set")
    )


def _compute_split_start_states(line_states_df: DataFrame) -> DataFrame:
    """Compute whether each split starts inside quotes and how many records end before it."""
    splits_df = line_states_df.groupBy(*_SPLIT_KEYS).agg(
        *(max_by(state, "line_no").alias(state) for state in _QUOTE_STATES),
        *(F.max(f"n_{state}").alias(f"n_{state}") for state in _QUOTE_STATES),
    )
    file_window = "OVER (PARTITION BY file_name ORDER BY split)"
    return (
        _accumulate_quote_state(splits_df, file_window)
        .selectExpr("*", f"lag(outside, 1, false) {file_window} AS starts_inside")
        .selectExpr("*", "if(starts_inside, n_inside, n_outside) AS n")
        .selectExpr(
            *_SPLIT_KEYS, "starts_inside", f"sum(n) {file_window} - n AS n_before"
        )
    )
