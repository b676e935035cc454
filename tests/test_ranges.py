"""The range join against a plain comparison, for ranges of every width."""

from __future__ import annotations

from cityframe.operators.ranges import range_join


def test_ranges_of_any_width_match_once(spark):
    values = [(street, number) for street in "ab" for number in range(0, 5000, 7)]
    ranges = [("a", 1, 0, 4999), ("a", 2, 98, 98), ("a", 3, 0, 10), ("b", 4, 50, 1700), ("b", 5, 1600, 3300),
              ("b", 6, 3199, 3201), ("c", 7, 0, 4999)]
    found = range_join(spark.createDataFrame(values, "street string, number int"),
                       spark.createDataFrame(ranges, "street string, id int, low int, high int"), ["street"], "number")
    expected = [(street, number, id) for street, number in values
                for name, id, low, high in ranges if name == street and low <= number <= high]
    assert sorted(map(tuple, found.select("street", "number", "id").collect())) == sorted(expected)


def test_ranges_listed_per_bucket_are_not_broadcast(spark):
    """Their estimated size leaves out how many buckets each range is listed in."""
    values = spark.range(1000).selectExpr("'a' street", "cast(id as int) number")
    ranges = spark.range(100).selectExpr("'a' street", "id", "cast(id * 10 as int) low", "cast(id * 10 + 900 as int) high")
    found = range_join(values, ranges, ["street"], "number")
    joins = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines()
             if "Join" in line and "__bucket" in line]
    assert len(joins) == 1 and "SortMergeJoin" in joins[0]
    assert found.count() == sum(1 for n in range(1000) for low in range(0, 1000, 10) if low <= n <= low + 900)
