import pytest

from curbline.llm import queries
from tests.outages import outages
from tests.support import to_sorted_rows


@pytest.mark.parametrize(
    "query",
    [
        queries.document_shards,
        queries.token_file_manifest,
        queries.balanced_mix,
        queries.code_lengths,
        queries.near_duplicate_components,
    ],
)
def test_results_are_unchanged_after_task_kills_and_shuffle_loss(
    spark, supplied, query
):
    expected = to_sorted_rows(query(spark, supplied))
    # Whether a stage loses its shuffle input depends on timing, so rerun if no stage was retried.
    for _ in range(5):
        with outages(spark) as retried_stages:
            assert to_sorted_rows(query(spark, supplied)) == expected
        if retried_stages:
            break
    assert retried_stages
