"""Recodes, classifiers and scores."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework import config as cfg
from casework.functions.text import title_case


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _map(mapping: dict) -> Column:
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.create_map(*pairs)


def recode(col: Column | str, canonical: tuple, synonyms: dict, unmapped: str, on_null: str) -> Column:
    """Map a value by its lower-cased (untrimmed) form.

    Canonical values map to themselves, synonyms to their canonical value.
    Unmapped values are kept ('keep') or title-cased ('title'); NULL gives
    ``on_null``.
    """
    c = _c(col)
    mapping = {v.lower(): v for v in canonical}
    mapping.update(synonyms)
    hit = F.try_element_at(_map(mapping), F.lower(c))
    fallback = c if unmapped == "keep" else title_case(c)
    return F.when(c.isNull(), F.lit(on_null)).otherwise(F.coalesce(hit, fallback))


def age_group(col: Column | str) -> Column:
    return recode(col, cfg.AGE_GROUPS, cfg.AGE_GROUP_SYNONYMS, "keep", "Unknown")


def region(col: Column | str) -> Column:
    return recode(col, cfg.REGIONS, cfg.REGION_SYNONYMS, "title", "Unknown")


def customer_type(col: Column | str) -> Column:
    return recode(col, cfg.CUSTOMER_TYPES, cfg.CUSTOMER_TYPE_SYNONYMS, "title", "Standard")


def gender(col: Column | str) -> Column:
    return recode(col, cfg.GENDERS, cfg.GENDER_SYNONYMS, "title", "Prefer not to say")


@dataclass(frozen=True)
class SeverityTier:
    name: str
    level: int
    score: int
    keywords: tuple
    mean_hours: float
    sd_hours: float


@dataclass(frozen=True)
class SeverityRules:
    """Severity tiers in match order (most severe first)."""

    tiers: tuple

    @classmethod
    def defaults(cls) -> "SeverityRules":
        return cls(tuple(SeverityTier(*t) for t in cfg.SEVERITY_TIERS))

    @classmethod
    def from_table(cls, levels: DataFrame) -> "SeverityRules":
        """Read all severity tiers; each becomes part of the classifying expressions."""
        rows = (
            levels.select("severity_name", "severity_level", "severity_score", "keywords",
                          "mean_hours", "sd_hours")
            .collect()
        )
        tiers = sorted(
            (SeverityTier(r.severity_name, r.severity_level, r.severity_score,
                          tuple(r.keywords or ()), r.mean_hours, r.sd_hours) for r in rows),
            key=lambda t: t.level,
        )
        return cls(tuple(tiers))

    def names(self) -> list[str]:
        return [t.name for t in self.tiers]

    def tier(self, name: str) -> SeverityTier:
        return next(t for t in self.tiers if t.name == name)

    def classify(self, clean: Column | str, stated: Column | str | None = None,
                 default: str = cfg.DEFAULT_SEVERITY, lowered: bool = False) -> Column:
        """First tier with a keyword found as a substring of the lower-cased text.

        Without a hit: the stated value as given when it is neither NULL nor
        empty, else ``default``. Pass ``lowered=True`` with a column that is
        already lower-cased: the text is then not lower-cased once per keyword.
        """
        text = _c(clean) if lowered else F.lower(_c(clean))
        if stated is None:
            fallback = F.lit(default)
        else:
            fallback = F.coalesce(F.nullif(_c(stated), F.lit("")), F.lit(default))
        expr = None
        for t in self.tiers:
            if not t.keywords:
                continue
            hit = None
            for kw in t.keywords:
                cond = text.contains(kw.lower())
                hit = cond if hit is None else hit | cond
            expr = F.when(hit, F.lit(t.name)) if expr is None else expr.when(hit, F.lit(t.name))
        return fallback if expr is None else expr.otherwise(fallback)

    def level(self, severity: Column | str) -> Column:
        """Level of the exactly equal tier name (1 = most severe), else NULL."""
        return F.try_element_at(_map({t.name: t.level for t in self.tiers}), _c(severity)).cast("int")

    def score(self, severity: Column | str) -> Column:
        """Score of the exactly equal tier name (4 = most severe), else NULL."""
        return F.try_element_at(_map({t.name: t.score for t in self.tiers}), _c(severity)).cast("int")

    def hours_law(self, severity: Column | str, fallback: str = cfg.FALLBACK_HOURS_SEVERITY) -> tuple:
        """(mean, sd) of handling hours by tier; unknown severities use ``fallback``."""
        sev = _c(severity)
        fb = self.tier(fallback)
        mean = F.coalesce(F.try_element_at(_map({t.name: t.mean_hours for t in self.tiers}), sev),
                          F.lit(fb.mean_hours))
        sd = F.coalesce(F.try_element_at(_map({t.name: t.sd_hours for t in self.tiers}), sev),
                        F.lit(fb.sd_hours))
        return mean, sd


def is_high_priority(severity: Column | str) -> Column:
    return F.coalesce(_c(severity).isin(*cfg.HIGH_PRIORITY_SEVERITIES), F.lit(False))


def urgency(score: Column | str, priority: Column | str) -> Column:
    """Severity score times (5 - priority); NULL when either is NULL."""
    return (_c(score) * (F.lit(5) - _c(priority))).cast("int")


def lexicon_hits(text: Column | str, words: tuple, lowered: bool = False) -> Column:
    """How many distinct words occur anywhere in the text as substrings."""
    t = _c(text) if lowered else F.lower(_c(text))
    total = F.lit(0)
    for w in words:
        total = total + t.contains(w).cast("int")
    return total.cast("int")


def sentiment(neg: Column, pos: Column) -> Column:
    return (
        F.when(neg.isNull() | pos.isNull(), F.lit(None).cast("string"))
        .when(neg > pos, F.lit("Negative"))
        .when(pos > neg, F.lit("Positive"))
        .otherwise(F.lit("Neutral"))
    )


def customer_segment(raw_type: Column | str, tenure_days: Column | str) -> Column:
    """Premium: High Value; Standard over a year: Loyal Standard; Standard:
    Standard; anything else, NULL included: Basic. The type is compared as given."""
    t, tenure = _c(raw_type), _c(tenure_days)
    return (
        F.when(t == "Premium", F.lit("High Value"))
        .when((t == "Standard") & (tenure > 365), F.lit("Loyal Standard"))
        .when(t == "Standard", F.lit("Standard"))
        .otherwise(F.lit("Basic"))
    )


LOWERED = "_lowered"


def with_lowered(df: DataFrame, text_col: Column | str) -> DataFrame:
    """Add the lower-cased text as its own column so that keyword tests share
    one lower-casing per row (Spark keeps a projection that is referenced
    many times instead of inlining it into every test)."""
    return df.withColumn(LOWERED, F.lower(_c(text_col)))


def classify_into(df: DataFrame, sev: SeverityRules, text_col: Column | str, stated: Column | str | None,
                  out: str) -> DataFrame:
    """``df`` with column ``out`` = the severity classified from ``text_col``."""
    return with_lowered(df, text_col).withColumn(out, sev.classify(LOWERED, stated, lowered=True)).drop(LOWERED)


def sentiment_into(df: DataFrame, text_col: Column | str, negative: tuple, positive: tuple,
                   out: str = "sentiment", hits: tuple | None = None) -> DataFrame:
    """``df`` with the lexicon sentiment of ``text_col`` (and optionally the
    two hit counts under the names in ``hits``)."""
    d = with_lowered(df, text_col)
    neg = lexicon_hits(LOWERED, negative, lowered=True)
    pos = lexicon_hits(LOWERED, positive, lowered=True)
    if hits:
        d = d.withColumns({hits[0]: neg, hits[1]: pos})
        return d.withColumn(out, sentiment(F.col(hits[0]), F.col(hits[1]))).drop(LOWERED)
    return d.withColumn(out, sentiment(neg, pos)).drop(LOWERED)
