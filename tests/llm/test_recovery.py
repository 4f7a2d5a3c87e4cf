"""Test that results are unchanged by task failures and lost shuffle output, as caused by executor loss."""

import threading
from contextlib import contextmanager

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import udf

from tests.comparison import assert_same_table
from tidesift.llm.byte_tokenizer import ByteTokenizer
from tidesift.llm.documents import get_tokenizer_path
from tidesift.llm.jaccard_join import jaccard_join
from tidesift.llm.queries import BYTE_RANKS
from tidesift.llm.substring_dedup import remove_repeated_passages
from tidesift.llm.training_shards import read_sequences, write_training_shards
from tidesift.scratch import new_scratch_path
from tidesift.sources.tables import read_table

# Spark aborts a stage after four consecutive failures.
N_FAILURES = 3


def stored_sequences(docs):
    shard_dir = new_scratch_path(docs.sparkSession, "shards")
    write_training_shards(
        docs,
        shard_dir,
        ByteTokenizer(get_tokenizer_path(BYTE_RANKS)),
        sequences_per_shard=100,
    )
    return read_sequences(docs.sparkSession, shard_dir)


@contextmanager
def losing_shuffles(spark):
    """Simulate executor loss by unregistering all map output as soon as one of the first shuffles produces any."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    first_shuffle_id = spark.sparkContext._jsc.sc().newShuffleId()
    stop_event = threading.Event()
    lost_shuffle_ids = []

    def drop_shuffle_outputs():
        while len(lost_shuffle_ids) < N_FAILURES and not stop_event.wait(0.005):
            for shuffle_id in set(range(first_shuffle_id, first_shuffle_id + 8)) - set(
                lost_shuffle_ids
            ):
                if tracker.getNumAvailableOutputs(shuffle_id):
                    tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))
                    lost_shuffle_ids.append(shuffle_id)

    thread = threading.Thread(target=drop_shuffle_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
    assert lost_shuffle_ids


@pytest.mark.parametrize(
    "operator", [jaccard_join, remove_repeated_passages, stored_sequences]
)
def test_results_are_unchanged_after_task_failures_and_shuffle_loss(
    spark, data_dir, operator
):
    @udf("string")
    def fail_on_first_attempt(doc_id, text):
        if doc_id == 700 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")
        return text

    docs = read_table(spark, data_dir, "documents")
    with losing_shuffles(spark):
        recovered = operator(
            docs.withColumn("text", fail_on_first_attempt("doc_id", "text"))
        ).toArrow()
    assert_same_table(recovered, operator(docs).toArrow())
