"""Tests for the trend stream's deduplication state, which is kept in Spark's state store."""

from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import Stopped, assert_rows, create_df
from wordtide.store import Store
from wordtide.streaming.state import STATE_SETTINGS
from wordtide.streaming.trend import track_words

TEXT_SCHEMA = "filename string, text string"
BATCH_SIZE = 10_000


@pytest.fixture
def send(spark, tmp_path):
    """Provide a function that streams DataFrames as batches and returns per-batch state metrics."""
    documents = spark.range(4 * BATCH_SIZE).selectExpr(
        "string(id) AS filename", "id % 2 AS shelf"
    )

    def run(*batches):
        for texts in batches:
            texts.coalesce(1).write.parquet(str(tmp_path / "in"), "append")
        reader = spark.readStream.schema(TEXT_SCHEMA).option("maxFilesPerTrigger", 1)
        stream = reader.parquet(str(tmp_path / "in"))
        query = track_words(stream, documents, str(tmp_path / "out"), ["x"], ["shelf"])
        query.awaitTermination()
        return [progress.stateOperators[0] for progress in query.recentProgress]

    return run


@pytest.fixture
def trend(spark, tmp_path):
    return (
        lambda: Store(spark, str(tmp_path / "out"))
        .read("trend")
        .drop("words_per_million")
    )


def test_state_lookups_for_new_filenames_stay_constant_as_state_grows(
    spark, send, trend, tmp_path
):
    batches = [spark.range(n * BATCH_SIZE, (n + 1) * BATCH_SIZE) for n in range(4)]
    states = send(
        *(ids.selectExpr("string(id) AS filename", "'x y' AS text") for ids in batches)
    )
    assert [state.numRowsTotal for state in states] == [
        2 * BATCH_SIZE * n for n in (1, 2, 3, 4)
    ]
    (n_lookups,) = {state.customMetrics["rocksdbGetCount"] for state in states}
    assert 0 < n_lookups <= 4 * BATCH_SIZE
    assert not any(
        state.customMetrics["rocksdbTotalBytesReadThroughIterator"] for state in states
    )
    assert Store(spark, str(tmp_path / "out")).tables == ["trend"]
    assert_rows(
        trend(),
        [(shelf, 2 * BATCH_SIZE, 2 * BATCH_SIZE, 4 * BATCH_SIZE) for shelf in (0, 1)],
    )
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_counts_exactly_once_after_failure_between_store_and_checkpoint_commits(
    spark, send, trend
):
    original_commit = Store.commit

    def commit_then_fail(store):
        original_commit(store)
        raise Stopped("Stopped on purpose")

    send(
        create_df(
            spark, TEXT_SCHEMA, [("0", "y"), ("1", None), ("stray", "x"), (None, "x")]
        )
    )
    with mock.patch.object(Store, "commit", commit_then_fail):
        with pytest.raises(StreamingQueryException, match="Stopped on purpose"):
            send(create_df(spark, TEXT_SCHEMA, [("0", "x y"), ("0", "y")]))
    assert_rows(trend(), [(0, 1, 1, 3), (1, 0, 0, 0)])
    send(
        create_df(
            spark, TEXT_SCHEMA, [("0", "x y"), ("0", "X x"), ("2", "x y"), ("1", None)]
        )
    )
    assert_rows(trend(), [(0, 4, 2, 7), (1, 0, 0, 0)])


def test_heavily_repeated_text_is_deduplicated_before_shuffle(spark, send, trend):
    (state,) = send(
        spark.range(5 * BATCH_SIZE).selectExpr("'0' AS filename", "'x' AS text")
    )
    assert (
        state.numRowsTotal == 2 and state.customMetrics["numDroppedDuplicateRows"] < 50
    )
    assert_rows(trend(), [(0, 1, 1, 1)])
