from contextlib import ExitStack

from roomtide.llm.staging import SHUFFLE_CLEANUP_KEY, freeing_shuffle_files


def test_overlapping_contexts_restore_shuffle_cleanup_config(spark):
    original_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    with ExitStack() as first_context:
        first_context.enter_context(freeing_shuffle_files(spark))
        with freeing_shuffle_files(spark):
            first_context.close()
            assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == original_value == "false"
