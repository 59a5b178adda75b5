"""Column rules against golden vectors and Python's own string functions."""

import re
from decimal import Decimal

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from starweave.functions import (category_title, clamp_negative_amount, iso_timestamp_text,
                                 order_total, phone_digits, phone_format, profit_margin,
                                 round_to_second, state_upper, status_lower)
from starweave.plans import extract_jobs, rule_jobs


def _one(spark, expr, value, ddl="s string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


def _many(spark, expr, values, ddl="s string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, {ddl}")
    return [r["r"] for r in df.select("i", expr.alias("r")).orderBy("i").collect()]


PHONES = [
    ("555.123.4567", "(555) 123-4567"),
    ("(555) 123-4567", "(555) 123-4567"),
    ("+1 555 123 4567", "+1 555 123 4567"),
    ("123-4567", "123-4567"),
    ("", ""),
    ("٥٥٥-123-4567", "(٥٥٥) 123-4567"),
    (" 555 123 4567 ", "(555) 123-4567"),
    ("555-010-1234 ext. 12", "555-010-1234 ext. 12"),
    ("５５５１２３４５６７", "(５５５) １２３-４５６７"),
    (None, "None"),
]


def test_phone_format_vectors(spark):
    got = _many(spark, phone_format(F.col("s")), [p for p, _ in PHONES])
    assert got == [e for _, e in PHONES]


def test_phone_rules_are_stable(spark):
    values = [p for p, _ in PHONES if p is not None]
    once = _many(spark, phone_format(F.col("s")), values)
    assert _many(spark, phone_format(F.col("s")), once) == once
    digits = _many(spark, phone_digits(F.col("s")), values)
    assert _many(spark, phone_digits(F.col("s")), digits) == digits
    assert digits == ["".join(ch for ch in v if re.match(r"\d", ch)) for v in values]


def test_state_and_status_case(spark):
    assert _many(spark, state_upper(F.col("s")), [" az ", "Massachusetts", "ß", "", None]) == \
        [" AZ ", "MASSACHUSETTS", "SS", "", "NONE"]
    assert _many(spark, status_lower(F.col("s")),
                 ["On Hold", " SHIPPED ", "ZURÜCKGESTELLT", "İPTAL", "", None]) == \
        ["on hold", " shipped ", "zurückgestellt", "i̇ptal", "", "none"]


CATEGORIES = [
    ("TV & AUDIO", "Tv & Audio"), ("e-books", "E-Books"), ("men's wear", "Men'S Wear"),
    ("3d printers", "3D Printers"), ("ölfilter & zubehör", "Ölfilter & Zubehör"),
    ("straßenbedarf", "Straßenbedarf"), ("  garden tools  ", "  Garden Tools  "),
    (None, "None"),
]


def test_category_title_vectors(spark):
    got = _many(spark, category_title(F.col("s")), [c for c, _ in CATEGORIES])
    assert got == [e for _, e in CATEGORIES]


# Letters, digits and punctuation that a category may hold; str.title() is the rule's model.
_ALPHABET = st.sampled_from(list("abcXYZ éÉöÖ-'&/3 .ñÑ_2"))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(_ALPHABET, max_size=20), min_size=1, max_size=30))
def test_category_title_equals_python_title(spark, values):
    assert _many(spark, category_title(F.col("s")), values) == [v.title() for v in values]


MARGINS = [
    ((8.00, 1.11), 86.12), ((40.00, 4.07), 89.83), ((1.60, 1.11), 30.62),
    ((10.00, 15.00), -50.0), ((1200.00, 800.00), 33.33), ((1.00, 11.00), -1000.0),
    ((0.00, 5.00), 0.0), ((-1.00, 5.00), 0.0),
    ((None, 5.00), None), ((0.00, None), None),
]


def _margin_rows(spark, pairs):
    rows = [(i, None if p is None else Decimal(str(p)), None if c is None else Decimal(str(c)))
            for i, (p, c) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "i int, price decimal(10,2), cost decimal(10,2)")
    return [r["m"] for r in
            df.select("i", profit_margin("price", "cost").alias("m")).orderBy("i").collect()]


def test_profit_margin_vectors(spark):
    assert _margin_rows(spark, [p for p, _ in MARGINS]) == [m for _, m in MARGINS]


_CENTS = st.integers(min_value=-500_00, max_value=500_00)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(_CENTS, _CENTS), min_size=1, max_size=200))
def test_profit_margin_equals_python_round(spark, pairs):
    values = [(p / 100, c / 100) for p, c in pairs]
    expected = []
    for p, c in values:
        price, cost = float(Decimal(f"{p:.2f}")), float(Decimal(f"{c:.2f}"))
        expected.append(round(((price - cost) / price) * 100, 2) if price > 0 else 0.0)
    assert _margin_rows(spark, values) == expected


def test_clamp_and_total(spark):
    df = spark.createDataFrame(
        [(Decimal("-0.01"), Decimal("1.10"), 3), (Decimal("0.00"), None, 2),
         (None, Decimal("99999999.99"), 5), (Decimal("5.00"), Decimal("2.50"), -1)],
        "t decimal(10,2), u decimal(10,2), q int")
    rows = df.select(clamp_negative_amount("t").alias("c"),
                     order_total("u", "q").alias("l")).collect()
    assert [r["c"] for r in rows] == [Decimal("0.00"), Decimal("0.00"), None, Decimal("5.00")]
    assert [r["l"] for r in rows] == [Decimal("3.30"), None, None, Decimal("-2.50")]


def test_timestamp_rounding_and_iso_text(spark):
    df = spark.createDataFrame(
        [("2024-01-01 23:59:59.5",), ("2024-01-29 06:15:02.0005",), ("2024-01-29 00:00:00",),
         ("2024-01-29 00:00:00.499999",), (None,)], "s string"
    ).select(F.col("s").cast("timestamp_ntz").alias("t"))
    rows = df.select(round_to_second("t").cast("string").alias("r"),
                     iso_timestamp_text("t").alias("iso")).collect()
    assert [r["r"] for r in rows] == ["2024-01-02 00:00:00", "2024-01-29 06:15:02",
                                      "2024-01-29 00:00:00", "2024-01-29 00:00:00", None]
    assert [r["iso"] for r in rows] == ["2024-01-01T23:59:59.500000",
                                        "2024-01-29T06:15:02.000500", "2024-01-29T00:00:00",
                                        "2024-01-29T00:00:00.499999", None]


def test_iso_format_and_audit_stamps(spark):
    import datetime as dt

    from starweave.functions import audit_timestamps, iso_format
    df = spark.createDataFrame(
        [(1, dt.date(2024, 1, 29), dt.datetime(2024, 1, 29, 6, 15, 2, 500), None)],
        "id int, d date, t timestamp_ntz, u timestamp_ntz")
    row = iso_format(df).first()
    assert tuple(row) == (1, "2024-01-29", "2024-01-29T06:15:02.000500", None)
    stamped = audit_timestamps(df, ["t", "u"], "2024-01-30 18:00:00").first()
    assert stamped["t"] == stamped["u"] == dt.datetime(2024, 1, 30, 18)
    assert stamped["d"] == dt.date(2024, 1, 29)


# Phone-like text: ASCII, Arabic-Indic and full-width digits, separators and letters.
_PHONE_CHARS = st.sampled_from(list("0123456789٠١٢٣٤٥٦٧٨٩０１２３４５６７８９ -.()+xet"))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(_PHONE_CHARS, max_size=16)), min_size=1,
                max_size=40))
def test_phone_format_keeps_digits_or_text(spark, values):
    given = ["None" if v is None else v for v in values]
    for before, after in zip(given, _many(spark, phone_format(F.col("s")), values)):
        digits = re.findall(r"\d", before)
        if len(digits) == 10:
            assert re.findall(r"\d", after) == digits
            assert re.fullmatch(r"\(\d{3}\) \d{3}-\d{4}", after)
        else:
            assert after == before


# Letters with special case mappings (sharp s, dotted and dotless i, accented letters).
_CASE_CHARS = st.sampled_from(list("abcXYZ ßİıiIéÉüÜñÑçÇøØ -'"))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(_CASE_CHARS, max_size=12)), min_size=1,
                max_size=40))
def test_case_rules_equal_python(spark, values):
    text = ["None" if v is None else v for v in values]
    assert _many(spark, state_upper(F.col("s")), values) == [t.upper() for t in text]
    assert _many(spark, status_lower(F.col("s")), values) == [t.lower() for t in text]


def test_unpriced_orders_are_listed(spark, data_root, caplog):
    folder = f"{data_root}/sf0.001"
    with caplog.at_level("WARNING"):
        priced = rule_jobs.price_lookup(spark, folder)
    listed = re.search(r"(\d+) orders have no product to price them; listed at (\S+)", caplog.text)
    errors = spark.read.parquet(listed[2])
    orders = spark.read.parquet(f"{folder}/src_orders.parquet").select("order_id")
    assert errors.count() == int(listed[1]) > 0
    both = errors.select("order_id").unionByName(priced.select("order_id"))
    assert sorted(both.collect()) == sorted(orders.collect())


def test_customers_come_in_the_order_of_their_key(spark, data_root):
    keys = [r.customer_id for r in extract_jobs.customers_by_key(spark, f"{data_root}/sf0.01").collect()]
    assert len(keys) > 100 and keys == sorted(keys)
