"""Text expressions against plain-Python versions on generated strings."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vigil.functions.text import split_terms, title_case

ALPHABET = "abcXYZ09 -/.,'()\tÉéñÜ&_"


def py_title(s: str) -> str:
    runs = re.findall(r"[^\W_]+|(?:[\W_])+", s)
    return "".join(r[:1].upper() + r[1:].lower() if r[:1].isalnum() else r for r in runs)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=20), min_size=1, max_size=40))
def test_title_case_and_split_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(title_case(F.col("s")).alias("t"), split_terms(F.col("s")).alias("p")).collect()
    assert [r.t for r in got] == [py_title(v) for v in values]
    assert [r.p for r in got] == [[x.strip(" ") for x in v.split(",")] for v in values]
