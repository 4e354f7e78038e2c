"""Group conversations into size-bounded runs of consecutive turns, and audit their rendering.

A rendered conversation is the concatenation of its rendered turns, so a very long one can be
converted, rendered and parsed run by run across many tasks. No Python runs on the executors.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    floor,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from ratewright.llm.chat_layouts import make_turn
from ratewright.llm.chat_template import ChatTemplate
from ratewright.operators.joins import lookup
from ratewright.operators.ranking import add_global_row_number
from ratewright.sources.workspace import materialize

# Approximate fixed overhead per turn, even an empty one.
_TURN_OVERHEAD_BYTES = 64

# Runs are split within segments of this many turns, so no window partition holds a whole
# long conversation.
_TURNS_PER_SEGMENT = 256


def group_turns(
    df: DataFrame,
    id_col: str = "conv_id",
    order_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    run_bytes: int = 1 << 20,
) -> DataFrame:
    """Group one-row-per-turn input into the id, ``run``, ``is_whole`` and canonical ``turns``.

    A conversation of up to ``run_bytes`` forms a single run. A longer one is sorted across tasks
    and split at turn boundaries into runs of about that size. Run numbers are increasing but not
    consecutive.

    A null role or text is treated as empty. Null positions sort last, and ties are broken by role
    and text. Duplicate rows are kept as repeated turns. Rows with a null id are dropped. Other
    columns are ignored, and empty input returns no rows.
    """
    position = struct(
        isnull(order_col).alias("is_last"), col(order_col).alias("number")
    )
    turn = make_turn(col(role_col), col(text_col)).alias("turn")
    turns = df.select(col(id_col).alias("id"), position.alias("position"), turn)
    turns = turns.dropna(subset="id")
    size = (
        _TURN_OVERHEAD_BYTES
        + octet_length("turn.role").cast("long")
        + octet_length("turn.text")
    )
    sizes = turns.groupBy("id").agg(F.sum(size).alias("size"))
    long_ids = materialize(sizes.filter(col("size") > run_bytes).select("id"))

    def collect_sorted(sort_col: str) -> Column:
        return sort_array(collect_list(struct(sort_col, "turn")))["turn"].alias("turns")

    short_df = (
        lookup(turns, long_ids, "id", how="left_anti")
        .groupBy("id")
        .agg(collect_sorted("position"))
    )
    runs = short_df.withColumns({"run": lit(0).cast("long"), "is_whole": lit(True)})
    if not long_ids.isEmpty():
        numbered = _add_turn_index(lookup(turns, long_ids, "id", how="left_semi"))
        segments = numbered.withColumn(
            "stretch", floor(col("number") / _TURNS_PER_SEGMENT)
        )
        byte_offset = (
            F.sum(size).over(Window.partitionBy("id", "stretch").orderBy("number"))
            - size
        )
        parts = segments.withColumn("part", floor(byte_offset / run_bytes))
        run_number = F.min("number").alias("run")
        split_runs = parts.groupBy("id", "stretch", "part").agg(
            run_number, collect_sorted("number")
        )
        runs = runs.unionByName(
            split_runs.withColumn("is_whole", lit(False)).select(runs.columns)
        )
    return runs.select(col("id").alias(id_col), "run", "is_whole", "turns")


def compute_conversation_digests(
    runs: DataFrame, template: ChatTemplate = ChatTemplate(), id_col: str = "conv_id"
) -> DataFrame:
    """Render the runs from ``group_turns``, parse them back, and compute per-conversation digests.

    Returns the id, ``n_turns``, ``turns_sha256`` (over each role and text, newline-terminated),
    ``loss_chars`` and ``loss_sha256`` (over all text in the loss spans) and ``formatted_chars``.
    Partial SHA-256 digests cannot be merged, so a conversation's runs are regrouped for that step
    only.
    """
    chat = col("chat")
    keys = col(id_col).alias("id"), "run", "is_whole"
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    parsed = (
        runs.select(*keys, template.render("turns").alias("chat"))
        .withColumns(
            {
                "turns": template.parse(chat["text"]),
                "trained": array_join(template.trained_texts(chat), ""),
                "n_chars": length(chat["text"]).cast("long"),
            }
        )
        .withColumns(
            {"n_turns": F.size("turns").cast("long"), "lines": array_join(lines, "")}
        )
    )

    def concat_runs(name: str) -> Column:
        parts = sort_array(collect_list(struct("run", name)))
        return concat_ws("", parts[name]).alias(name)

    sums = (F.sum(name).alias(name) for name in ("n_turns", "n_chars"))
    grouped_runs = parsed.filter("NOT is_whole").groupBy("id")
    merged = grouped_runs.agg(*sums, concat_runs("lines"), concat_runs("trained"))
    return merged.unionByName(parsed.filter("is_whole").select(merged.columns)).select(
        col("id").alias(id_col),
        "n_turns",
        sha2("lines", 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        col("n_chars").alias("formatted_chars"),
    )


def _add_turn_index(turns: DataFrame) -> DataFrame:
    """Add a global row number in turn order.

    Range partitioning samples the sort keys, so the text is included in the key only for ties.
    """
    ties = (
        turns.groupBy("id", "position")
        .agg(count("*").alias("n_tied"))
        .filter("n_tied > 1")
    )
    flagged = lookup(turns, materialize(ties), "id", "position")
    tie_break = when(isnotnull("n_tied"), col("turn"))
    return add_global_row_number(flagged, ["id", "position", tie_break], "number")
