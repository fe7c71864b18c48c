import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from curbline.llm.ordering import add_row_number, add_exclusive_prefix_sum
from curbline.llm.parcels import PackedShuffle
from tests.support import assert_rows_equal


@pytest.mark.parametrize("fan_out", [3, 512])
def test_packed_shuffle_routes_records_to_their_group_for_any_fan_out(spark, fan_out):
    shuffle = PackedShuffle(20, {"value": "<i8"}, fan_out)

    def pack_batches(batches):
        for batch in batches:
            values = batch["id"].to_numpy()
            packed = shuffle.pack(group=values % 20, value=values << 40)
            assert len(packed) <= fan_out
            yield packed

    def unpack_group(group_table):
        records = shuffle.unpack(group_table)
        return pa.table(
            {
                "group": group_table["group"][:1],
                "values": [np.sort(records["value"] >> 40)],
            }
        )

    packed_df = spark.range(-500, 500, 1, 4).mapInArrow(
        pack_batches, PackedShuffle.SCHEMA
    )
    result_df = shuffle.grouped(packed_df).applyInArrow(
        unpack_group, "group int, values array<long>"
    )
    assert_rows_equal(
        result_df, [(group, list(range(group - 500, 500, 20))) for group in range(20)]
    )


def test_row_numbers_and_prefix_sums_span_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(0, 900, 1, 6).selectExpr(
        "id % 2 AS side", "greatest(id, 400) AS value"
    )
    values_by_side = {
        side: sorted(max(i, 400) for i in range(side, 900, 2)) for side in (0, 1)
    }
    expected = [
        (side, value, number)
        for side, values in values_by_side.items()
        for number, value in enumerate(values)
    ]
    assert_rows_equal(add_row_number(df, ["value"], within=["side"]), expected)

    sparse_df = session.range(50).selectExpr("id", "id * 300000 AS position")
    assert_rows_equal(
        add_exclusive_prefix_sum(sparse_df, col("id")).select("id", "before"),
        [(i, sum(range(i))) for i in range(50)],
    )
