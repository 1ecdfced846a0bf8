from pyspark.sql.functions import col, xxhash64

from holdback.llm.sieve import apply_bloom_filter
from holdback.sources.small import create_small_df
from tests.llm.support import to_sorted_tuples


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    retained_ids = {
        row.id
        for row in apply_bloom_filter(
            spark.range(200_000), spark.range(0, 200_000, 10), xxhash64("id")
        ).collect()
    }
    assert retained_ids >= set(range(0, 200_000, 10))
    assert len(retained_ids) < 20_100


def test_bloom_filter_preserves_rows_despite_column_name_collisions(spark):
    source = [(-1, "a", "b"), (-1, "a", "b"), (5, None, None), (None, "c", "d")]
    source = create_small_df(
        spark, source, "key bigint, sieve_word string, sieve_bits string"
    )
    keys_df = create_small_df(spark, [(-1,), (-1,), (None,)], "key bigint")
    assert (
        to_sorted_tuples(apply_bloom_filter(source, keys_df, col("key")).collect())
        == [(-1, "a", "b")] * 2
    )
    assert apply_bloom_filter(source, keys_df.limit(0), col("key")).collect() == []
