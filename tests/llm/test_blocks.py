"""Test that stored blocks round-trip rows, tolerate task retries and never shuffle text."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import coalesce, lit, octet_length, udf

from tickfold.llm.arrays import byte_lengths
from tickfold.llm.blocks import Blocks


def with_text_sizes(docs, block_bytes):
    blocks = Blocks(docs, block_bytes)
    sizes_df = blocks.map(
        lambda block: [block.rows, byte_lengths(block.texts)], "row bigint, size bigint"
    )
    return blocks.annotated(sizes_df)


def test_columns_of_any_name_and_type_pass_through(spark):
    docs = spark.range(50).selectExpr(
        "int(nullif(id % 7, 0)) AS DOC_ID",
        "if(id = 3, NULL, repeat('é', id)) AS Text",
        "timestamp_micros(id) AS seen",
        "to_timestamp_ntz('2024-01-01') AS `local time`",
        "named_struct('tags', array('a', NULL), 'price', 1.50BD) AS `a.b`",
        "map('key', id) AS content",
        "NULL AS nothing",
        "'old' AS SIZE",
    )

    actual_df = with_text_sizes(docs, block_bytes=500)

    size = coalesce(octet_length("text"), lit(0)).cast("bigint")
    expected_df = docs.drop("size").withColumn("size", size)
    assert actual_df.dtypes == expected_df.dtypes
    assert actual_df.orderBy("seen").collect() == expected_df.collect()


def test_task_retry_is_idempotent_and_only_map_output_is_shuffled(spark, settings):
    @udf("string")
    def fail_on_first_attempt(doc_id):
        if doc_id == 900 and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return "x" * (doc_id % 9)

    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    docs = spark.range(0, 1000, numPartitions=2).withColumn(
        "text", fail_on_first_attempt("id")
    )

    actual_df = with_text_sizes(docs.toDF("doc_id", "text"), block_bytes=4000)

    plan = actual_df._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall("Exchange", plan)) == 1 and "Bucketed: true" in plan
    assert sorted(actual_df.collect()) == [
        (n, "x" * (n % 9), n % 9) for n in range(1000)
    ]
    assert not [table for table in spark.catalog.listTables() if "blocks" in table.name]


def test_rejects_block_size_too_large_to_index(spark):
    with pytest.raises(ValueError, match="block_bytes"):
        Blocks(spark.range(1), 1 << 30)
