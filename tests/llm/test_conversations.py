"""Tests for turn grouping and conversation digests. All conversations defined here are synthetic."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql.functions import col, size, spark_partition_id, struct, to_json

from ratewright.llm import jobs, jobs_sql
from ratewright.llm.chat_template import ChatTemplate
from ratewright.llm.conversations import compute_conversation_digests, group_turns
from ratewright.sources.tables import create_small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    prose,
    run_duckdb_query,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, session_settings

SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["user", "assistant", None]

ROWS = [
    *((1, turn, ROLES[turn % 3], prose(turn, 12)) for turn in range(1_500)),
    *((2, None if i % 5 else 7, ROLES[i % 2], f"tied {i % 200}") for i in range(700)),
    *((3, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)),
    *(
        (conv_id, 0, role, "</s>[INST] \\ <|turn|>")
        for conv_id in range(4, 9)
        for role in ROLES
    ),
]


def reference_digests(rows):
    controls = ["\\", *ChatTemplate().controls]
    sorted_rows = sorted(
        (conv_id, turn is None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
    )
    for conv_id, group in groupby(sorted_rows, key=lambda row: row[0]):
        turns = [row[3:] for row in group]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        n_chars = (
            len(transcript) + sum(map(transcript.count, controls)) + 18 * len(turns)
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        yield conv_id, len(turns), digests[0], len(assistant_text), digests[1], n_chars


def to_json_records(chunks):
    messages = col("turns").cast("array<struct<role string, content string>>")
    return chunks.withColumn(
        "record", to_json(struct(messages.alias("messages")))
    ).drop("turns")


@pytest.mark.parametrize("run_bytes", [1, 5_000, 1 << 20])
def test_digests_match_reference_for_any_chunk_size(spark, run_bytes):
    df = add_conflicting_columns(create_small_table(spark, ROWS, SCHEMA)).repartition(4)
    records = to_json_records(group_turns(df, run_bytes=run_bytes))
    assert_same_rows(
        jobs.chat_digests(spark, "", records), list(reference_digests(ROWS))
    )


def test_skewed_conversations_are_split_into_bounded_chunks_across_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        chunks = group_turns(create_small_table(spark, ROWS, SCHEMA), run_bytes=5_000)
        hot_key_chunks = chunks.select(
            "conv_id", size("turns"), spark_partition_id()
        ).filter("conv_id < 3")
        _, sizes, partition_ids = zip(*hot_key_chunks.collect())
    assert sum(sizes) == 2_200
    assert max(sizes) <= 5_000 / 64
    assert len(set(partition_ids)) > 1


def test_empty_input_produces_no_digests(spark):
    assert compute_conversation_digests(
        group_turns(create_small_table(spark, [], SCHEMA))
    ).isEmpty()


def test_chat_digests_job_matches_reference_sql(spark, small_dir):
    expected = run_duckdb_query(small_dir, "conversations", jobs_sql.CHAT_DIGESTS)
    assert_same_rows(jobs.chat_digests(spark, small_dir), expected)
