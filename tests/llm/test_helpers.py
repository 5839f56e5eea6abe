import random
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dimlake.llm.batches import slice_batches
from dimlake.llm.columns import Carried, only, scan
from dimlake.llm.inbox import Inbox
from dimlake.llm.totals import with_preceding_totals
from dimlake.workspace import Scratch
from tests.support import NON_DEFAULT_CONF, to_multiset, frame, settings, values


def test_scan_computes_prefix_sums_for_any_array_length(spark):
    arrays = [list(range(1, n + 1)) for n in (0, 1, 2, 3, 4, 5, 8, 9, 31, 32, 33, 1000)]
    df = frame(spark, "items array<int>", [(items,) for items in arrays])
    sums = values(
        df.select(scan(F.col("items"), lambda a, b: a + b).alias("sums")), "sums"
    )
    assert sums == [list(accumulate(items)) for items in arrays]


def test_preceding_totals_accumulate_across_range_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaaabc"), position, rng.randrange(9)) for position in range(600)
    ]
    expected, totals = Counter(), Counter()
    for group, position, amount in rows:
        expected[group, position, amount, totals[group]] += 1
        totals[group] += amount
    with settings(spark, NON_DEFAULT_CONF), Scratch(spark) as scratch:
        df = frame(spark, "name string, place int, amount long", rows)
        result = with_preceding_totals(
            df, ["place"], scratch, ["name"], before=F.col("amount")
        )
        assert to_multiset(result) == expected


def test_passthrough_columns_handle_dotted_duplicate_and_conflicting_names(spark):
    df = (
        spark.range(1)
        .select(*map(F.lit, range(5)))
        .toDF("a.b", "x", "x", "Score", "_carried0")
    )
    carried = Carried(df)
    result = carried.restore(
        carried.frame.withColumn("score", carried["a.b"] + 9), "score"
    )
    assert result.columns == ["a.b", "x", "x", "_carried0", "score"]
    assert tuple(result.first()) == (0, 1, 2, 4, 9)
    with pytest.raises(ValueError, match="needs a column 'text'"):
        carried["text"]


def test_selects_first_case_sensitive_column_match(spark):
    df = (
        spark.range(1)
        .select(*map(F.lit, range(4)))
        .toDF("TEXT", "text", "text", "doc_id")
    )
    assert only(df, "doc_id", "text").first().asDict() == {"doc_id": 3, "text": 1}


def test_slice_batches_preserves_all_rows_intact():
    texts = ["ab", None, "x" * 50, "", "cd", "ef", "gh"]
    slices = [
        batch["t"].to_pylist()
        for batch in slice_batches([pa.record_batch({"t": texts})], "t", 4)
    ]
    assert sum(slices, []) == texts
    assert len(slices) == 3


def test_inbox_routes_rows_by_task_id(spark, tmp_path):
    df = frame(spark, "task int, word string", [(0, "a"), (2, "b"), (2, "c")])
    inbox = Inbox.send(df, f"file:{tmp_path}/with space and 100%")
    actual = [sorted(inbox.read(task_id)["word"].to_pylist()) for task_id in range(3)]
    assert actual == [["a"], [], ["b", "c"]]
