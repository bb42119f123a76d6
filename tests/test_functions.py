from pyspark.sql import functions as F

from loomkit.functions import SPACE_OR_TAB, base_name, is_digits, is_plain_decimal, split_fields, split_first


def _one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_split_drops_trailing_empty_fields_only(spark):
    cases = {
        "a,,b,,": ["a", "", "b"],
        ",a": ["", "a"],
        "": [""],
        ",,": [],
        "a": ["a"],
    }
    for text, want in cases.items():
        assert _one(spark, split_fields(F.col("s"), ","), text) == want, text


def test_split_tab_and_space_tokens(spark):
    assert _one(spark, split_fields(F.col("s"), SPACE_OR_TAB), "a  b\tc \t") == ["a", "", "b", "c"]
    assert _one(spark, split_fields(F.col("s"), SPACE_OR_TAB), " \t ") == []
    assert _one(spark, split_fields(F.col("s"), SPACE_OR_TAB), " x") == ["", "x"]


def test_split_first(spark):
    for text, want in {"a:b:c": ("a", "b:c"), "a": ("a", ""), ":b": ("", "b")}.items():
        head, rest = split_first(F.col("s"), ":")
        row = spark.createDataFrame([(text,)], "s string").select(head.alias("h"), rest.alias("r")).first()
        assert (row["h"], row["r"]) == want


def test_pick_fields_from_start_and_end(spark):
    from loomkit.sources import pick_fields
    from tests.conftest import lines_df

    # Made-up ragged rows: seven and eight fields, and a bad measure.
    lines = lines_df(spark, ["1\tp\tip\th\t10\t20\t200", "2\tq\tip\t\t\t30\t40\t404", "3\tr\tip\th\tx\t1\t200", "4"])
    fields = {"phone": (2, "string"), "up": (-3, "bigint"), "down": (-2, "bigint")}
    got = {r["line_no"]: (r["phone"], r["up"], r["down"]) for r in pick_fields(lines, fields, permissive=True).collect()}
    assert got == {1: ("p", 10, 20), 2: ("q", 30, 40), 3: ("r", None, 1), 4: (None, None, None)}
    try:
        pick_fields(lines, fields).collect()
    except Exception as e:
        assert "CAST" in str(e) or "cast" in str(e)
    else:
        raise AssertionError("a strict cast of 'x' must fail")


def test_key_value_splits_at_the_first_separator(spark):
    from loomkit.sources import key_value
    from tests.conftest import lines_df

    got = [tuple(r) for r in key_value(lines_df(spark, ["a:b:c", "a", ":b"]), ":").collect()]
    assert got == [("a", "b:c"), ("a", ""), ("", "b")]


def test_base_name_keeps_odd_characters(spark):
    assert _one(spark, base_name(F.col("s")), "inbox/00/a+b 1%.txt") == "a+b 1%.txt"
    assert _one(spark, base_name(F.col("s")), "plain.txt") == "plain.txt"


def test_digit_and_decimal_checks(spark):
    assert _one(spark, is_digits(F.col("s")), "123") is True
    for bad in ["", "-", "N/A", "12a", "1e3", "0x1F", "1234567890123456789", " 12"]:
        assert _one(spark, is_digits(F.col("s")), bad) is False, bad
    for good in ["1", "-1", "12.50", "0.5"]:
        assert _one(spark, is_plain_decimal(F.col("s")), good) is True, good
    for bad in ["x", "", "n/a", "12,5", "1.", ".5", "1e3"]:
        assert _one(spark, is_plain_decimal(F.col("s")), bad) is False, bad
