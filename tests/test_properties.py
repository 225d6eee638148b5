"""Property tests: the JVM text expressions agree with the plain-Python rules on random text."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodgauge.functions.text import clean_text, strip_whitespace, tokenize
from tests.helpers import clean
from tests.helpers import tokenize as py_tokenize

# Characters that exercise every rule: Unicode whitespace (and the zero-width
# space, which is not whitespace), deleted punctuation, token prefixes, case
# pairs with special lower-casing, and emoji.
ALPHABET = list(
    " \t\n\x0b\x0c\r\x1c\x1f\x85\xa0   ​    　"
    ".()!|?;\"/,~{}-`@&#:'%"
    "aArRtThHpPmMgGsSwWΣσςİiIΟΔé…"
) + ["\U0001F600", "rt", "http", "@x", "&amp;", "RT @u:", "maga", "SWAMP"]

texts = st.lists(st.lists(st.sampled_from(ALPHABET), max_size=25).map("".join), min_size=50, max_size=50)


@settings(max_examples=4, deadline=None)
@given(texts)
def test_clean_and_strip_match_python(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, t string")
    out = df.select("i", clean_text(F.col("t")).alias("c"), strip_whitespace(F.col("t")).alias("s")).collect()
    for r in out:
        assert r.c == clean(batch[r.i])
        assert r.s == batch[r.i].strip()
    again = spark.createDataFrame([(r.i, r.c) for r in out], "i int, t string").select("i", clean_text(F.col("t")).alias("c"))
    assert {r.i: r.c for r in again.collect()} == {r.i: r.c for r in out}


@settings(max_examples=4, deadline=None)
@given(texts)
def test_tokenizer_matches_python(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, t string")
    for r in tokenize(df, "t", "w").collect():
        assert r.w == py_tokenize(batch[r.i])


# Made-up CSV lines: fields built from quotes, commas, spaces, digits and
# letters, so quoting, doubled quotes, cut text and padded labels all occur.
CSV_PIECES = ['"', '""', ",", " ", "1", "0", "-", "+", "a", "b", "x y", "\t", "é"]
csv_lines = st.lists(st.lists(st.sampled_from(CSV_PIECES), max_size=30).map("".join), min_size=60, max_size=60)


@settings(max_examples=5, deadline=None)
@given(csv_lines)
def test_csv_fields_match_python_csv(spark, lines):
    from moodgauge.sources import corpus
    from tests.helpers import parse_csv_line

    df = spark.createDataFrame([(i, "f/x.csv", i, line) for i, line in enumerate(lines)], "line_id bigint, file string, line_no bigint, line string")
    parsed = {r.line_id: r for r in corpus.parse_lines(df).collect()}
    for i, line in enumerate(lines):
        want = parse_csv_line(line)
        got = parsed[i]
        if isinstance(want, str):
            assert got.reason == want, line
        else:
            assert got.reason is None and (got.label, got.sentence, got.tweet) == want, line


# Made-up message payloads: objects whose fields take every JSON type, plus
# arrays, scalars and truncated text.
json_scalars = st.one_of(
    st.none(), st.booleans(), st.integers(min_value=-(2**63), max_value=2**63 - 1),
    st.floats(allow_nan=False, allow_infinity=False), st.text(max_size=12),
)
json_values = st.recursive(json_scalars, lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(max_size=5), inner, max_size=3), max_leaves=6)
payload = st.fixed_dictionaries(
    {},
    optional={"text": json_values, "post_id": json_values, "lang": json_values, "user": json_values, "ts": json_values},
)


def _encode(obj, indent, cut):
    import json

    raw = json.dumps(obj, indent=indent, ensure_ascii=bool(indent)).encode("utf-8")
    return raw[: max(0, len(raw) - cut)] if cut else raw


messages_st = st.lists(
    st.tuples(st.one_of(payload, json_values), st.sampled_from([None, 6]), st.sampled_from([0, 0, 0, 3])),
    min_size=40, max_size=40,
)


@settings(max_examples=5, deadline=None)
@given(messages_st)
def test_decode_matches_python_json(spark, items):
    from moodgauge.sources.messages import decode_messages
    from tests.helpers import decode

    values = [_encode(obj, indent, cut) for obj, indent, cut in items]
    df = spark.createDataFrame(
        [("t", 0, i, None, None, v) for i, v in enumerate(values)],
        "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary",
    )
    got = {r.offset: r for r in decode_messages(df).collect()}
    for i, v in enumerate(values):
        status, obj = decode(v)
        assert (got[i].reason or "ok") == status, v
        if status == "ok":
            assert got[i].text == obj["text"]
            pid = obj.get("post_id")
            want_pid = pid if isinstance(pid, int) and not isinstance(pid, bool) else None
            assert got[i].post_id == want_pid, v
