"""Report JSON: the explicit schema the jobs read and the parse step.

Reports are parsed once with ``from_json`` and an explicit schema, so Jackson
skips every key the jobs do not use (long narratives included) and builds no
intermediate document. Scalar fields are read as text, which turns JSON numbers
into their digits. A field of the wrong JSON type becomes NULL without losing
the other fields of the report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

_S = T.StringType()

DEVICE_SCHEMA = T.StructType([
    T.StructField("brand_name", _S),
    T.StructField("generic_name", _S),
    T.StructField("manufacturer_d_name", _S),
    T.StructField("device_operator", _S),
    T.StructField("device_report_product_code", _S),
    T.StructField("model_number", _S),
    T.StructField("openfda", T.StructType([
        T.StructField("device_class", _S),
        T.StructField("device_name", _S),
    ])),
])

PATIENT_SCHEMA = T.StructType([
    T.StructField("patient_problems", T.ArrayType(_S)),
])

REPORT_SCHEMA = T.StructType([
    T.StructField("mdr_report_key", _S),
    T.StructField("date_received", _S),
    T.StructField("date_of_event", _S),
    T.StructField("event_type", _S),
    T.StructField("health_professional", _S),
    T.StructField("product_problems", T.ArrayType(_S)),
    T.StructField("patient", T.ArrayType(PATIENT_SCHEMA)),
    T.StructField("device", T.ArrayType(DEVICE_SCHEMA)),
])

def parse_report(text: Column) -> Column:
    """The report struct of a JSON text (all fields NULL when it is not valid)."""
    return F.from_json(text, REPORT_SCHEMA)


def parse_whole(text: Column, value_type: str) -> Column:
    """A struct with the ``value`` of a JSON text and ``whole``, which is only true if
    the text holds that value and nothing else.

    The parser stops at the end of the first value and would pass over text that
    follows it, so the text is read as one field of an object with another one behind."""
    wrapped = F.concat(F.lit('{"value":'), text, F.lit(',"whole":true}'))
    return F.from_json(wrapped, f"value {value_type}, whole boolean, {CORRUPT} string", {"columnNameOfCorruptRecord": CORRUPT})


def _objects(text: Column, name: str, element: T.StructType) -> Column:
    """The list ``name`` of a report whose elements are not all objects: those that aren't become NULL."""
    texts = F.from_json(text, f"{name} array<string>").getField(name)
    return F.transform(texts, lambda e: F.when(F.json_object_keys(e).isNotNull(), F.from_json(e, element)))


def with_report(df: DataFrame, text_col: str = "raw_data", out: str = "r") -> DataFrame:
    """Add the parsed report ``out`` and the flag ``is_object`` to ``df``.

    ``is_object`` tells whether the text is one JSON object and nothing else. A list of
    devices or patients with an element that is no object is lost in the first parse;
    only such reports have these lists read again, element by element.

    The parse is produced by a one-element ``inline``. A filter on a plain
    projected column would be pushed below the projection with the parse
    copied into it, parsing every report twice; a filter on a generator's
    output cannot be, so each report is parsed exactly once.
    """
    text = F.col(text_col)

    def checked(parsed: Column) -> Column:
        report = parsed.getField("value")
        lost = parsed.getField(CORRUPT).isNotNull() & (report.getField("device").isNull() | report.getField("patient").isNull())
        mended = F.struct(*[
            F.coalesce(report.getField(f.name), _objects(text, f.name, f.dataType.elementType)).alias(f.name)
            if f.name in ("device", "patient") else report.getField(f.name).alias(f.name) for f in REPORT_SCHEMA])
        return F.struct(F.when(lost & report.isNotNull(), mended).otherwise(report).alias(out),
                        F.coalesce(parsed.getField("whole") & report.isNotNull(), F.lit(False)).alias("is_object"))

    return df.select(*df.columns, F.inline(F.transform(F.array(parse_whole(text, REPORT_SCHEMA.simpleString())), checked)))


def first_device(r: Column) -> Column:
    return F.get(r.getField("device"), 0)


def first_patient(r: Column) -> Column:
    return F.get(r.getField("patient"), 0)


def any_device_code(r: Column, code: str) -> Column:
    """True when some device of the report has exactly this product code."""
    return F.coalesce(
        F.exists(r.getField("device"),
                 lambda d: d.getField("device_report_product_code") == F.lit(code)),
        F.lit(False))
