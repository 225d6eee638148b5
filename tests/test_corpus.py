"""CSV corpus parsing, tokenization and stop words, checked against Python's csv reader."""

from collections import Counter

from pyspark.sql import functions as F

from moodgauge.functions.text import default_stop_words
from moodgauge.plans import corpus_jobs
from moodgauge.sources import corpus
from moodgauge.sources.tables import read_table
from tests.helpers import parse_csv_line, tokenize

# Made-up corpus lines covering quoting, escapes, cut text, padded labels,
# headers, short and empty lines.
ODD_LINES = [
    '1,1,web,"  good, very good  "',
    '2,0,web,"said ""no"" twice"',
    "3,1,web,left,right",
    "5, 1 ,web,padded",
    "4,0,web",
    "id,label,source,text",
    "",
    '6,"1",web,"unterminated, still text',
    '7,1,web,"quoted"tail"x,more',
    '8,1.0,web,text',
    "9,,web,empty label",
    "10,-1,web,negative",
    '11,1,web,""',
    "12,1,web,",
    '13,0,we"b,"a ""b"" c"',
    "14,+2,web, spaced　",
]


def _check(spark, lines):
    df = spark.createDataFrame([(i, "f/x.csv", i + 1, line) for i, line in enumerate(lines)], "line_id bigint, file string, line_no bigint, line string")
    parsed = {r.line_id: r for r in corpus.parse_lines(df).collect()}
    for i, line in enumerate(lines):
        want = parse_csv_line(line)
        got = parsed[i]
        if isinstance(want, str):
            assert got.reason == want, line
        else:
            assert got.reason is None, line
            assert (got.label, got.sentence, got.tweet) == want, line


def test_odd_lines(spark):
    _check(spark, ODD_LINES)


def test_all_lines_match_python_csv(spark, data_root):
    for scale in ("sf0.01", "odd"):
        lines = read_table(spark, f"{data_root}/{scale}", "corpus_lines").select("line").collect()
        _check(spark, [r.line for r in lines])


def test_accepted_and_rejected_cover_every_line(spark, sf001):
    accepted = corpus_jobs.parse_labeled_corpus(spark, sf001).select("line_id")
    rejected = corpus_jobs.corpus_line_rejects(spark, sf001).select("line_id")
    total = read_table(spark, sf001, "corpus_lines").count()
    assert accepted.count() + rejected.count() == total
    assert accepted.intersect(rejected).count() == 0


def test_tokenizer_rules(spark):
    # Made-up sentences covering negations, doubled and edge spaces, punctuation and empty input.
    cases = ["I am NOT happy", "Good  day", " x y ", "no, the end.", "", " ", "a b​c\td\n"]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cases)], "line_id int, sentence string")
    from moodgauge.functions.text import remove_stop_words, tokenize as tok

    out = {r.line_id: r for r in remove_stop_words(tok(df, "sentence", "words"), "words", "base").collect()}
    for i, c in enumerate(cases):
        assert out[i].words == tokenize(c), c
    assert out[0].base == ["happy"]
    assert out[3].base == ["no,", "end."]
    assert out[4].words == [""]
    assert out[5].words == []


def test_stop_words_idempotent(spark, sf001):
    base = corpus_jobs.remove_stop_words(spark, sf001)
    from moodgauge.functions.text import remove_stop_words

    again = remove_stop_words(base, "base_words", "again")
    assert again.where(F.col("again") != F.col("base_words")).count() == 0
    assert len(default_stop_words()) == 181


def test_vocabulary_counts_brute_force(spark, sf001):
    stop = set(default_stop_words())
    lines = corpus.labeled_sentences(read_table(spark, sf001, "corpus_lines"), "stream_train").collect()
    occ, per_line = Counter(), Counter()
    for r in lines:
        toks = [t for t in tokenize(r.sentence) if t.lower() not in stop]
        occ.update(toks)
        per_line.update(set(toks))
    got = {r.token: (r.occurrences, r.lines) for r in corpus_jobs.corpus_vocabulary_counts(spark, sf001).collect()}
    assert got == {t: (occ[t], per_line[t]) for t in occ}


def test_label_balance_sums(spark, sf001):
    rows = corpus_jobs.corpus_label_balance(spark, sf001).collect()
    assert {r.corpus for r in rows} == {"stream_train", "offline_train", "offline_test"}
    for r in rows:
        assert r.lines == r.accepted + r.rejected
        assert r.accepted == r.positive + r.negative + r.other_label


def test_train_test_overlap_brute_force(spark, sf001):
    lines = corpus.labeled_sentences(read_table(spark, sf001, "corpus_lines")).collect()
    train, test = {}, {}
    for r in lines:
        c = r.file.split("/")[0]
        if c == "offline_train":
            train.setdefault(r.sentence, []).append(r.label)
        elif c == "offline_test":
            test.setdefault(r.sentence, []).append(r.label)
    want = {
        s: (len(train[s]), len(test[s]), len(set(train[s] + test[s])) == 1) for s in train.keys() & test.keys()
    }
    got = {r.sentence: (r.train_lines, r.test_lines, r.labels_agree) for r in corpus_jobs.train_test_overlap(spark, sf001).collect()}
    assert got == want


def test_parse_writes_rejects_to_quarantine(spark, sf001):
    import glob
    import os

    from moodgauge.session import checkpoint_root

    root = checkpoint_root(spark)
    before = set(glob.glob(os.path.join(root.replace("file:", ""), "corpus-quarantine-*")))
    corpus_jobs.parse_labeled_corpus(spark, sf001)
    after = set(glob.glob(os.path.join(root.replace("file:", ""), "corpus-quarantine-*")))
    new = after - before
    assert len(new) == 1
    stored = spark.read.parquet(new.pop())
    assert stored.count() == corpus_jobs.corpus_line_rejects(spark, sf001).count()
