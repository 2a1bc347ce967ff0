import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, input_file_name, lit

from pricetide import session
from pricetide.functions.dates import week_start
from pricetide.sinks.loading import guarded_append, replace_keys
from pricetide.sinks.table import Layout, Table
from pricetide.sinks.warehouse import Warehouse
from tests.builders import day, make_df, product, products, values
from tests.settings import force_shuffle_joins


def test_missing_table_reads_empty_and_create_is_idempotent(spark, warehouse):
    assert not warehouse["products"].exists and warehouse["products"].read().isEmpty()
    warehouse["products"].create()
    warehouse["products"].append(products(product()))
    warehouse["products"].create()
    assert warehouse["products"].read().count() == 1
    with pytest.raises(ValueError, match="other columns"):
        Table(spark, warehouse["products"].path, Layout({"id": "string"}))


def test_table_opens_at_latest_version_and_can_be_compacted(warehouse):
    table = warehouse["products"]
    for version in range(1, 10):
        table.append(products(product(version)))
        assert warehouse["products"].version == version
    table.compact()
    assert values(warehouse["products"].read(), "price") == list(range(1, 10))
    assert (len(table.read().inputFiles()), len(table.retired_paths())) == (1, 9)


def test_columns_are_matched_by_name(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path, products=f"{tmp_path}/else where")
    df = products(product(title="Lamp"))
    warehouse["products"].append(
        df.select(lit(1).alias("extra"), *reversed(df.columns))
    )
    assert warehouse["products"].read().collect() == df.collect()


def test_interrupted_overwrite_leaves_table_unchanged(
    warehouse, stop_before_publishing
):
    warehouse["products"].append(products(product(1)))
    stop_before_publishing("products")
    with pytest.raises(InterruptedError):
        warehouse["products"].overwrite(products(product(2)))
    assert values(warehouse["products"].read(), "price") == [1]
    assert len(warehouse["products"].retired_paths()) == 1


def test_null_partition_date_fails_entire_load(warehouse):
    with pytest.raises(ValueError, match="without a search_date"):
        warehouse["products"].append(products(product(), product(search_date=None)))
    assert warehouse["products"].is_empty


def test_tables_can_be_queried_in_sql(spark, warehouse):
    warehouse["products"].append(products(product(3)))
    warehouse.register_views("shop_")
    assert spark.sql("SELECT price FROM shop_products").first().price == 3
    assert spark.catalog.dropTempView(
        "shop_products"
    ) and not spark.catalog.tableExists("shop_bars")


def test_second_concurrent_writer_fails_to_commit(warehouse):
    first_writer = warehouse["products"]
    second_writer = warehouse["products"]
    guarded_append(first_writer, products(product(1)))
    with pytest.raises(FileExistsError):
        guarded_append(second_writer, products(product(2)))
    assert values(warehouse["products"].read(), "price") == [1]


def test_files_are_sorted_and_date_filter_prunes_partitions(warehouse):
    table = warehouse["products"]
    table.append(
        products(
            *(
                product(search_terms=terms, search_date=day(n))
                for terms in "cab"
                for n in (0, 1)
            )
        )
    )
    df = table.read()
    first_file, second_file = sorted(Path(table.path).rglob("*.parquet"))
    assert pq.read_table(first_file, partitioning=None)["search_terms"].to_pylist() == [
        "a",
        "b",
        "c",
    ]

    # Corrupt the other date's file so the read fails unless its partition is pruned.
    second_file.write_bytes(b"not parquet")
    assert values(df.filter(col("search_date") == day(0)), "search_terms") == [
        "a",
        "b",
        "c",
    ]


def test_guarded_append_skips_batch_with_already_loaded_date(warehouse):
    warehouse["products"].append(products(product(1), product(1, search_date=day(7))))
    incoming_df = products(*(product(2, search_date=day(n)) for n in (0, 1, 8, 8)))

    report = guarded_append(
        warehouse["products"], incoming_df, week_start("search_date")
    )
    assert values(report, "*") == [(day(0), 2, 1, "skipped"), (day(7), 2, 0, "loaded")]
    version = warehouse["products"].version
    rerun_report = guarded_append(
        warehouse["products"], incoming_df, week_start("search_date")
    )
    assert values(rerun_report, "outcome") == ["skipped"] * 2
    assert warehouse["products"].version == version
    assert values(warehouse["products"].read(), "search_date") == [
        day(0),
        day(7),
        day(8),
        day(8),
    ]


def test_replace_keys_rewrites_only_files_with_matching_keys(warehouse):
    table = warehouse["products"]
    table.append(products(product(id="a"), product(id="b", search_date=day(1))))
    replaced_files = table.read([str(day(0))]).inputFiles()
    table.append(products(product(id="c")))
    unchanged_files = set(table.read().inputFiles()) - set(replaced_files)
    replace_keys(
        table,
        products(product(id="a", search_date=day(2))),
        products(product(id="a")).select("id"),
    )
    assert values(table.read(), "id", "search_date") == [
        ("a", day(2)),
        ("b", day(1)),
        ("c", day(0)),
    ]
    assert len(unchanged_files) == 2 and unchanged_files < set(
        table.read().inputFiles()
    )


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_skewed_date_and_search_key_is_written_by_multiple_tasks(
    spark, tmp_path, adaptive
):
    new_spark = spark.newSession()
    new_spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    new_spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    columns = {"search_date": "date", "search_terms": "string", "price": "double"}
    table = Table(
        new_spark,
        tmp_path,
        Layout(columns, "search_date", cluster_by=("search_terms",)),
    )
    table.append(
        new_spark.range(0, 100_000, numPartitions=8)
        .select(lit(day(0)), lit("hot"), "id")
        .toDF(*columns)
    )
    assert table.read().count() == 100_000 and len(table.read().inputFiles()) >= 4


def test_large_partition_is_clustered_and_upsert_rewrites_only_affected_files(
    spark, tmp_path
):
    columns = {"search_date": "date", "search_terms": "string", "price": "double"}
    table = Table(
        spark, tmp_path, Layout(columns, "search_date", cluster_by=("search_terms",))
    )
    search_col = expr("if(id % 3 = 0, 'hot', string(pmod(hash(id), 200)))")
    with force_shuffle_joins(spark):
        table.append(
            spark.range(0, 30_000, numPartitions=8)
            .select(lit(day(0)), search_col, "id")
            .toDF(*columns)
        )
    search_files_df = table.read().select("search_terms", input_file_name()).distinct()
    n_files = dict(search_files_df.groupBy("search_terms").count().collect())
    assert n_files.pop("hot") >= 3 and max(n_files.values()) <= 2

    files_before = set(table.read().inputFiles())
    n_other_rows = table.read().filter("search_terms != '7'").count()
    late_df = make_df(
        columns, [{"search_date": day(0), "search_terms": "7", "price": -1.0}]
    )
    replace_keys(table, late_df, late_df.drop("price"))
    reopened = Table(spark, tmp_path, table.layout)
    assert (
        len(files_before - set(reopened.read().inputFiles()))
        == n_files["7"]
        == len(reopened.retired_paths())
    )
    assert reopened.read().count() == n_other_rows + 1 and reopened.loaded_dates() == {
        day(0)
    }
    assert reopened.retired_paths(unused_for=datetime.timedelta(hours=1)) == []


def test_scratch_folder_requires_shared_storage_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(session, "CHECKPOINT_SETTING", "spark.pricetide.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="shared storage"):
        session.create_scratch_folder(spark, "test")
