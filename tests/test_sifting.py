"""Filtering by key must not drop unmatched rows, even when the filter is saturated."""

import pytest

from holdfast.operators import sifting
from tests.support import assert_same_rows, make_df


@pytest.mark.parametrize(
    ("max_blocks", "key_type"), [(1, "int"), (1000, "int"), (1000, "long")]
)
def test_anti_join_is_exact_with_nulls_duplicates_and_saturated_filter(
    spark, settings, monkeypatch, max_blocks, key_type
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(sifting, "MAX_BLOCKS", max_blocks)
    keys = [(number, name) for number in [None, *range(500)] for name in (None, "a")]
    df = make_df(spark, "number int, name string", keys * 2)
    excluded_keys = keys[::3]
    remaining_df = sifting.without_keys(
        df, make_df(spark, f"number {key_type}, name string", excluded_keys * 2)
    )
    assert_same_rows(
        remaining_df,
        make_df(
            spark, df.schema, [key for key in keys * 2 if key not in excluded_keys]
        ),
    )
