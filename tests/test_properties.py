"""Generated inputs checked against brute-force Python versions of the
parsing and tokenizing rules."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodwire.functions.text import tokens
from moodwire.operators.model import predict
from moodwire.plans import common
from moodwire.sources import training_csv as csv


def parse_line(line: str):
    """Left-to-right reading of the CSV rules; None when malformed."""
    if line.endswith("\r"):
        line = line[:-1]
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, value = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        value.append('"')
                        j += 2
                        continue
                    if j + 1 == n or line[j + 1] == ",":
                        break
                    return None
                value.append(line[j])
                j += 1
            fields.append("".join(value))
            i = j + 1
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            fields.append(line[i:j])
            i = j
        if i >= n:
            break
        i += 1
        if i == n:
            fields.append("")
            break
    if len(fields) != 6:
        return None
    return [f if f != "" else None for f in fields]


def java_split_tokens(text: str):
    low = text.lower()
    if low == "":
        return [""]
    parts = re.split("[ \t\n\x0b\f\r]", low)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


FIELD_CHARS = st.sampled_from(['"', ",", "a", "b", " ", "4", "\r", "-", "é"])
fields = st.lists(st.text(FIELD_CHARS, max_size=5), min_size=4, max_size=8)


def render(parts, quote_mask):
    out = []
    for p, q in zip(parts, quote_mask):
        out.append('"' + p.replace('"', '""') + '"' if q else p)
    return ",".join(out)


lines = st.one_of(
    st.text(FIELD_CHARS, max_size=30),
    st.builds(render, fields, st.lists(st.booleans(), min_size=8, max_size=8)),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(lines, min_size=1, max_size=40))
def test_csv_parse_matches_brute_force(spark, batch):
    df = spark.createDataFrame([(i, "f", i, l) for i, l in enumerate(batch)],
                               "line_id long, file string, line_no long, line string")
    got = {r.line_id: [r[f"c{k}"] for k in range(6)] for r in csv.csv_scan(df).collect()}
    expected = {i: parse_line(l) for i, l in enumerate(batch) if parse_line(l) is not None}
    assert got == expected


WS_TEXT = st.text(st.sampled_from([" ", "\t", "\n", "\x0b", "\f", "\r", "A", "b", " ", "İ", "é"]), max_size=12)


@settings(max_examples=60, deadline=None)
@given(st.lists(WS_TEXT, min_size=1, max_size=30))
def test_tokens_match_java_split(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = {r.id: r.t for r in df.select("id", tokens("text").alias("t")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == java_split_tokens(t), repr(t)


def test_scoring_plan_has_no_python_udf(spark, sf01):
    model = common.sentiment_model(spark, sf01)
    df = predict(model, common.table(spark, sf01, "score_requests"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_tokens_of_sql_and_model_agree(spark, sf01):
    from pyspark.ml.feature import Tokenizer
    req = common.table(spark, sf01, "score_requests").where(F.col("text").isNotNull())
    ml = Tokenizer(inputCol="text", outputCol="ml").transform(req).select("request_id", "ml", tokens("text").alias("sql"))
    assert ml.where(F.col("ml") != F.col("sql")).count() == 0
