"""Text-to-feature columns: bathroom parsing, substring flags and wildcards."""

from __future__ import annotations

import pytest

from nightledger.functions import text

from .conftest import plan_text

BATHROOMS = [
    ("1 bath", 1.0, "private"),
    ("2 baths", 2.0, "private"),
    ("1.5 baths", 1.5, "private"),
    ("2.5 baths", 2.5, "private"),
    ("1 shared bath", 1.0, "shared"),
    ("Shared half-bath", None, "shared"),
    ("2 private, 1 shared", 2.0, "shared"),
    (".5 bath", 5.0, "private"),
    ("1,5 baths", 1.0, "private"),
    ("", None, "private"),
    (None, None, "private"),
    ("Half-bath", None, "private"),
    ("1.5 SHARED baths", 1.5, "shared"),
]


def test_bathroom_count_and_type(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in BATHROOMS], "t string")
    got = df.select("t", text.bathroom_count("t").alias("n"), text.bathroom_type("t").alias("k")).collect()
    assert [(r.t, r.n, r.k) for r in got] == BATHROOMS


def test_first_number_text(spark):
    df = spark.createDataFrame([("1.5 shared baths",), (".5 bath",), ("1,5 baths",), ("Half-bath",), ("",)], "t string")
    got = [r.x for r in df.select(text.first_number_text("t").alias("x")).collect()]
    assert got == ["1.5", "5", "1", None, None]


@pytest.mark.parametrize(
    "value, needle, expected",
    [
        ("['email', 'phone']", "email", True),
        ("['work_email']", "email", True),
        ("['offline_government_id']", "government_id", True),
        ("['government-id']", "government_id", True),
        ("['GOVERNMENT_ID']", "government_id", True),
        ("None", "email", False),
        ("[]", "phone", False),
        (None, "phone", None),
        ('["Kitchenette"]', "kitchen", True),
        ('["Window AC unit"]', "air conditioning", False),
        ('["Hot water kettle"]', "hot water", True),
    ],
)
def test_like_ci(spark, value, needle, expected):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(text.like_ci("v", needle).alias("m")).first().m is expected


def test_flag_tables_keep_their_order():
    assert [n for n, _ in text.AMENITY_FLAGS][:3] == ["has_air_conditioning", "has_lockbox", "has_first_aid_kit"]
    assert len(text.AMENITY_FLAGS) == 10 and len(text.VERIFICATION_FLAGS) == 10


def test_flags_stay_in_code_generation(spark):
    df = spark.createDataFrame([("x",)], "v string")
    plan = plan_text(df.select(*[c.alias(n) for n, c in text.amenity_flags("v").items()]))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
