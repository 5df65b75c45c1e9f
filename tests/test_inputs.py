"""Tests that only small tables with few files are repartitioned across all cores on read."""

from tickloom.sources.inputs import read_repartitioned, get_table_path


def has_shuffle(df) -> bool:
    return "Exchange" in df._jdf.queryExecution().executedPlan().toString()


def test_repartitions_only_small_tables_with_few_files(spark, tmp_path):
    data_dir = str(tmp_path)
    cores = spark.sparkContext.defaultParallelism
    for name, n_files in {"single": 1, "split": cores}.items():
        spark.range(100 * cores, numPartitions=n_files).write.parquet(
            get_table_path(data_dir, name)
        )

    repartitioned_df = read_repartitioned(spark, data_dir, "single")
    assert has_shuffle(repartitioned_df) == (cores > 1)
    assert sorted(row.id for row in repartitioned_df.collect()) == list(
        range(100 * cores)
    )
    assert not has_shuffle(read_repartitioned(spark, data_dir, "single", max_bytes=1))
    assert not has_shuffle(read_repartitioned(spark, data_dir, "split"))
