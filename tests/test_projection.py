from civicframe.operators.projection import (
    cast_columns,
    drop_columns,
    filter_allowed_values,
    filter_equals,
    filter_excluded_values,
    filter_present,
    filter_range,
    rename_columns,
    select_columns,
    split_by_flag,
)


def test_drop_and_rename(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert drop_columns(df, ["b", "b", "zz"]).columns == ["a", "c"]
    assert rename_columns(df, {"a": "x", "x": "y", "nope": "q"}).columns == ["y", "b", "c"]
    assert select_columns(df, ["c", "a"]).columns == ["c", "a"]


def test_filters(spark):
    df = spark.createDataFrame([(" 1", "a", 5.0), ("2", "b", 250.0), ("01", None, 0.0), ("x", "", -1.0)],
                               "t string, s string, v double")
    assert sorted(r.t for r in filter_equals(df, "t", 1, as_int=True).collect()) == [" 1", "01"]
    assert [r.s for r in filter_allowed_values(df, "s", ["a", "b"]).collect()] == ["a", "b"]
    assert [r.s for r in filter_excluded_values(df, "s", ["a"]).collect()] == ["b", ""]
    assert [r.s for r in filter_present(df, "s").collect()] == ["a", "b"]
    assert [r.v for r in filter_range(df, "v", lower=0, upper=232).collect()] == [5.0]


def test_split_by_flag_and_casts(spark):
    df = spark.createDataFrame([(True, "9"), (False, "x"), (None, " 11 ")], "f boolean, seats string")
    yes, no = split_by_flag(df, "f")
    assert yes.count() == 1 and no.count() == 1
    out = cast_columns(df, {"seats": "int", "f": "int"}).collect()
    assert [(r.f, r.seats) for r in out] == [(1, 9), (0, None), (None, 11)]
