"""Tests for splitting JSON arrays across tasks. All documents, valid or corrupt, are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from milepost.session import settings
from milepost.sources.json_arrays import fixed_splits, read_elements

FRAGMENTS = [*'[]{},:"\\\n é😀', "},{", '"},{"', ",,"]


def random_json_value(rng: random.Random, depth: int):
    kind = rng.choice(["text", "plain", "list", "object"][: 4 if depth else 2])
    if kind == "text":
        return "".join(rng.choices(FRAGMENTS, k=rng.choice([0, 3, 40])))
    if kind == "plain":
        return rng.choice([7, -0.5, True, None])
    members = [random_json_value(rng, depth - 1) for _ in range(rng.randint(0, 4))]
    return (
        members
        if kind == "list"
        else {f"k,{n}": member for n, member in enumerate(members)}
    )


def collect_elements(spark, input_dir, split_bytes: int) -> list:
    conf = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.maxPartitionNum": 4,
    }
    with settings(spark, conf), fixed_splits(spark):
        elements_df = read_elements(spark, str(input_dir), lit(True))
        return elements_df.withColumn("task", spark_partition_id()).collect()


@pytest.mark.parametrize("split_bytes", [17, 400, 1 << 20])
def test_elements_are_independent_of_split_boundaries(spark, tmp_path, split_bytes):
    rng, expected = random.Random(split_bytes), []
    for file_index, dump_options in enumerate(
        [{}, {"indent": 1}, {"separators": (",", ":")}]
    ):
        array = [random_json_value(rng, 3) for _ in range(30)]
        text = json.dumps(array, ensure_ascii=False, **dump_options)
        (tmp_path / f"{file_index}.json").write_text(text, encoding="utf-8")
        expected += array
    actual = [
        json.loads(row.value) for row in collect_elements(spark, tmp_path, split_bytes)
    ]
    assert sorted(map(json.dumps, actual)) == sorted(map(json.dumps, expected))


def test_single_line_array_with_malformed_elements_is_split_across_tasks(
    spark, tmp_path
):
    valid_texts = (
        json.dumps({"id": n, "tags": [{"a": "],{"}, {"b": n}]}) for n in range(2_000)
    )
    texts = [text[:-1] if n % 7 == 0 else text for n, text in enumerate(valid_texts)]
    (tmp_path / "export.json").write_text(f"[{','.join(texts)}]")
    elements = collect_elements(spark, tmp_path, 5_000)
    assert sorted(row.value for row in elements) == sorted(texts)
    partition_ids = [row.task for row in elements]
    assert max(map(partition_ids.count, set(partition_ids))) < len(texts) / 2
