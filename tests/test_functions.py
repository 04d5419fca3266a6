"""Edge cases of the column rules, on small rows built here."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from casework.config import RunConfig
from casework.functions import dates, rules, text
from casework.functions.rules import SeverityRules

SEV = SeverityRules.defaults()
AS_OF = datetime(2026, 1, 1)


def one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


# Made-up complaint texts for the test.
TEXT_CASES = [
    # input, clean_text, words after cleaning, severity of the cleaned text, sentiment of the input
    ("  URGENT:\tsite   outage @ noon ", "URGENT site outage  noon", 4, "Critical", "Neutral"),
    ("Billing  error, terrible and awful", "Billing error, terrible and awful", 5, "High", "Negative"),
    ("A minor question", "A minor question", 3, "Medium", "Neutral"),
    ("cosmetic scratch, great otherwise", "cosmetic scratch, great otherwise", 4, "Low", "Positive"),
    ("The majority left unsatisfied", "The majority left unsatisfied", 4, "High", "Positive"),
    ("café arrived cold #42", "café arrived cold 42", 4, "Medium", "Neutral"),
    ("good good good but bad", "good good good but bad", 5, "Medium", "Neutral"),
    ("Parcel came late", "Parcel came late", 3, "Medium", "Neutral"),
    ("", "", 0, "Medium", "Neutral"),
    (None, "", 0, "Medium", None),
]


@pytest.mark.parametrize("raw,clean,words,severity,sentiment", TEXT_CASES)
def test_text_rules(spark, raw, clean, words, severity, sentiment):
    df = spark.createDataFrame([(raw,)], "t string").select(text.clean_text("t").alias("c"), "t")
    row = df.select("c", text.word_count("c").alias("w"), SEV.classify("c").alias("s"),
                    rules.sentiment(rules.lexicon_hits(F.lower(text.strip_ws("t")), ("bad", "terrible", "awful",
                                                                                     "horrible", "worst", "hate",
                                                                                     "angry", "frustrated")),
                                    rules.lexicon_hits(F.lower(text.strip_ws("t")), ("good", "great", "excellent",
                                                                                     "amazing", "love", "happy",
                                                                                     "satisfied"))).alias("m")).first()
    assert (row["c"], row["w"], row["s"], row["m"]) == (clean, words, severity, sentiment)


def test_clean_text_unicode(spark):
    # Made-up text: combining mark, emoji, no-break space, vertical tab, one-half, NEL.
    raw = "é ok  fine\x0bnow \U0001F600 ½\x85end!"
    assert one(spark, raw, text.clean_text("v")) == "e ok fine now  ½ end!"


def test_severity_fallbacks(spark):
    # Made-up texts with stated severities, including dirty ones.
    df = spark.createDataFrame([("nothing here", "Severe"), ("nothing", ""), ("nothing", None), ("nothing", " low ")],
                               "t string, s string")
    got = [r[0] for r in df.select(SEV.classify("t", "s")).collect()]
    assert got == ["Severe", "Medium", "Medium", " low "]


def test_strip_and_words(spark):
    assert one(spark, "  a\tb \n", text.strip_ws("v")) == "a\tb"
    assert one(spark, "   ", text.strip_ws("v")) == ""
    assert one(spark, None, text.strip_ws("v")) is None
    assert one(spark, " a  b　c ", text.word_count("v")) == 3


@pytest.mark.parametrize("raw,expected", [
    ("2024-01-06", datetime(2024, 1, 6)),
    (" 2024-01-06 10:11:12 ", datetime(2024, 1, 6, 10, 11, 12)),
    ("2024-01-06T10:11:12.5", datetime(2024, 1, 6, 10, 11, 12, 500000)),
    ("2024-01-06T10:11:12Z", datetime(2024, 1, 6, 10, 11, 12)),
    ("2024-01-06T10:11:12.123456+02:00", datetime(2024, 1, 6, 10, 11, 12, 123456)),
    ("1/6/2024", datetime(2024, 1, 6)),
    ("12/31/2024", datetime(2024, 12, 31)),
    ("2025-02-30", None), ("2024-13-01", None), ("0000-01-01", None), ("31/12/2024", None),
    ("not a date", None), ("", None), (None, None), ("2024-1-6", None), ("2024-01-06T10:11:12.1234567", None),
    ("2024-01-06Z", None),
])
def test_parse_timestamp(spark, raw, expected):
    assert one(spark, raw, dates.parse_timestamp("v")) == expected


def test_elapsed_days(spark):
    rows = [(datetime(2025, 12, 31, 22),), (datetime(2026, 1, 1, 2),), (datetime(2025, 12, 30),), (None,)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    assert [r[0] for r in df.select(dates.elapsed_days("ts", AS_OF)).collect()] == [0, -1, 2, None]


def test_ext_calendar(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 6),), (None,)], "ts timestamp_ntz")
    cal = dates.ext_calendar("ts")
    rows = df.select(*[v.alias(k) for k, v in cal.items()]).collect()
    assert tuple(rows[0]) == ("Saturday", "January", 0, True)
    assert tuple(rows[1]) == (None, None, None, False)


@pytest.mark.parametrize("fn,raw,expected", [
    (rules.region, "NorthEast", "North"), (rules.region, "mid-west", "Mid-West"), (rules.region, " north", " North"),
    (rules.region, None, "Unknown"), (rules.age_group, "Senior", "65+"), (rules.age_group, "teen", "teen"),
    (rules.age_group, None, "Unknown"), (rules.customer_type, "VIP", "Premium"),
    (rules.customer_type, "trial", "Trial"), (rules.customer_type, None, "Standard"), (rules.gender, "M", "Male"),
    (rules.gender, "unknown", "Prefer not to say"), (rules.gender, None, "Prefer not to say"),
])
def test_recodes(spark, fn, raw, expected):
    assert one(spark, raw, fn("v")) == expected


def test_names_email_phone(spark):
    # Made-up names, address and phone number.
    df = spark.createDataFrame([("MARY-JANE", "o'brien", " A@B.Com ", "+1 (555) 010.22x7")],
                               "f string, l string, e string, p string")
    r = df.select(text.full_name(text.clean_name("f"), text.clean_name("l")).alias("n"),
                  text.email_domain(text.clean_email("e")).alias("d"), text.clean_phone("p").alias("p")).first()
    assert tuple(r) == ("Mary-Jane O'Brien", "b.com", "+1 (555) 010227")
    assert one(spark, "McDONALD", text.clean_name("v")) == "Mcdonald"
    assert one(spark, "a@b@c", text.email_domain(text.clean_email("v"))) == "b"
    assert one(spark, "nope", text.email_domain(text.clean_email("v"))) is None
    assert one(spark, "a@", text.email_domain(text.clean_email("v"))) == ""


def test_rank_urgency_segment(spark):
    assert one(spark, "Severe", SEV.level("v")) is None
    assert one(spark, "Severe", rules.is_high_priority("v")) is False
    df = spark.createDataFrame([("Critical", 1), ("Low", 4), ("Critical", 5), (None, 1)], "s string, p int")
    got = [r[0] for r in df.select(rules.urgency(SEV.score("s"), "p")).collect()]
    assert got == [16, 1, 0, None]
    seg = spark.createDataFrame([("Standard", 365), ("Standard", 366), (None, 10), ("Standard", None),
                                 ("Premium", 1)], "t string, d int")
    assert [r[0] for r in seg.select(rules.customer_segment("t", "d")).collect()] == [
        "Standard", "Loyal Standard", "Basic", "Standard", "High Value"]


def test_draws_do_not_depend_on_partitioning(spark):
    from casework.functions import draws
    a = spark.range(1000).repartition(7).select("id", draws.standard_normal(7, "x", F.col("id")).alias("z"))
    b = spark.range(1000).coalesce(1).select("id", draws.standard_normal(7, "x", F.col("id")).alias("z"))
    assert sorted(a.collect()) == sorted(b.collect())
    stats = spark.range(20000).select(draws.standard_normal(7, "x", F.col("id")).alias("z")).agg(
        F.avg("z"), F.stddev("z")).first()
    assert abs(stats[0]) < 0.05 and abs(stats[1] - 1) < 0.05


def test_config_as_of_default():
    assert RunConfig().as_of == AS_OF


def test_duplicate_rows_by_digest(spark):
    from casework.operators.quality import duplicate_rows
    # Made-up rows: shifted boundaries, NULL against '', and one true repeat.
    rows = [("a", "bc"), ("ab", "c"), (None, "x"), ("", "x"), ("ab", "c")]
    df = spark.createDataFrame(rows, "p string, q string")
    assert duplicate_rows(df, ["p", "q"], "t").first()["duplicates"] == 1
