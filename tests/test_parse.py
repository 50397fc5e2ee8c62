"""Raw-field parsing: null tokens, numbers in odd notations, whole-number checks, the discount flag."""

from pyspark.sql import functions as F

from basketlens.functions.parse import parse_double, parse_flag, parse_integral, parse_label
from basketlens.schema import FIELDS, RAW_LINE_SCHEMA
from basketlens.sources.raw import parse_columns, typed_lines

CASES = [
    # text, as double, as int, flag, label
    ("14.0", 14.0, 14, False, "14.0"),
    ("14.5", 14.5, None, False, "14.5"),
    ("1e1", 10.0, 10, False, "1e1"),
    (" 41", 41.0, 41, False, " 41"),
    ("$1,120.20", None, None, False, "$1,120.20"),
    ("1.120,20", None, None, False, "1.120,20"),
    ("Infinity", None, None, False, "Infinity"),
    ("1e400", None, None, False, "1e400"),
    ("NaN", None, None, False, None),
    ("-nan", None, None, False, None),
    ("", None, None, False, None),
    (None, None, None, False, None),
    ("TRUE", None, None, True, "TRUE"),
    ("yes ", None, None, False, "yes "),
    ("1", 1.0, 1, True, "1"),
    ("1.0", 1.0, 1, False, "1.0"),
    ("-0.01", -0.01, None, False, "-0.01"),
    ("3000000000", 3e9, None, False, "3000000000"),
    ("+7", 7.0, 7, False, "+7"),
    (".5", 0.5, None, False, ".5"),
]


def test_single_column_parsers(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "t string")
    got = df.select(parse_double(F.col("t")), parse_integral(F.col("t"), "int"), parse_flag(F.col("t")),
                    parse_label(F.col("t"))).collect()
    assert [tuple(r) for r in got] == [c[1:] for c in CASES]


def test_staged_parser_agrees(spark):
    rows = [(1, i + 2, *([c[0]] * len(FIELDS))) for i, c in enumerate(CASES)]
    df = spark.createDataFrame(rows, RAW_LINE_SCHEMA)
    typed = parse_columns(df, None, ["line_no"]).orderBy("line_no").collect()
    for r, c in zip(typed, CASES):
        assert r["total_spend"] == c[1] and r["age"] == c[2] and r["discount_applied"] == c[3]
        assert r["city"] == c[4]
    assert typed[CASES.index(("3000000000", 3e9, None, False, "3000000000"))]["customer_id"] == 3000000000


def test_generated_code_is_short_enough_to_be_compiled(spark):
    lines = spark.range(3).select("id", *[F.col("id").cast("string").alias(c) for c in FIELDS])
    stages = parse_columns(lines, None, ["id"])._jdf.queryExecution().debug().codegenToSeq()
    sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.length())]
    assert max(sizes, default=0) < 8000  # the JVM interprets longer methods


def test_fields_missing_from_a_header_are_null(spark):
    lines = spark.createDataFrame([(1, 2, *(["7"] * len(FIELDS))), (3, 2, *(["7"] * len(FIELDS)))], RAW_LINE_SCHEMA)
    files = spark.createDataFrame([(1, ["Age"]), (3, None)], "file_id bigint, header array<string>")
    named, unknown = typed_lines(lines, files).orderBy("file_id").collect()
    assert named["age"] == 7 and named["city"] is None and named["discount_applied"] is False
    assert unknown["age"] == 7 and unknown["city"] == "7"
