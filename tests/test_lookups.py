"""Numbering IDs attaches each dictionary by one join."""

from starling.operators.ids import encode_ids, id_dictionary


def test_encoding_joins_each_dictionary_once(spark):
    ratings = spark.createDataFrame([("u", "a", 3.0), ("v", "a", 4.0), ("v", "b", 5.0)], "user_id string, business_id string, stars double")
    encoded = encode_ids(ratings, id_dictionary(ratings, "user_id"), id_dictionary(ratings, "business_id"))
    plan = encoded._jdf.queryExecution().optimizedPlan().toString()
    # Each dictionary also joins the offsets of its partitions.
    assert sum("Join " in line for line in plan.splitlines()) == 4
    assert {tuple(r) for r in encoded.collect()} == {(1, 1, 3.0), (2, 1, 4.0), (2, 2, 5.0)}
