"""Keep or drop texts by a learned list of readable rules over text statistics.

Rules such as ``symbol_share >= 0.12 and n_words >= 40`` are learned from
labelled texts by sequential covering: a rule grows by the threshold that gains
most, is pruned on labelled texts set aside, and takes the texts it covers out
of the search for the next one. The list becomes one ordered Spark expression.
Statistics, counting and judging are DataFrame expressions throughout.
"""

from __future__ import annotations

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.ranks import seeded_fraction
from churnscope.llm.storage import stored
from churnscope.sources.tables import read_table

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5  # words
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

LABELLED_TEXTS = 40_000  # about so many at most are learned from
SET_ASIDE = 1 / 3  # of them for pruning
CUTS = 40  # thresholds tried for each statistic
MOST_RULES, MOST_CONDITIONS = 10, 3
LEAST_TEXTS = 5  # that a rule covers
LEAST_PURITY = 0.8  # share of bad texts among those that a rule covers


def with_text_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns COUNTS for the column ``text``; null has no words.

    ``word_chars`` counts the characters of all words, ``n_dup_lines`` lines
    with a word that equal an earlier line, and ``n_repeat_words`` the words
    inside 5-word windows that the text holds more than once.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words, windows, tagged = F.col("_words"), F.col("_windows"), F.col("_tagged")
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = df.withColumns({"_words": F.array_remove(F.split(whole, SPACES), ""), "_lines": lines})
    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)])
    )
    hashed = split.withColumn("_windows", F.when(F.size(words) > WINDOW, hashes))
    # Only texts that repeat a window need to know where.
    places = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    sorted_windows = hashed.withColumn("_tagged", F.when(F.size(F.array_distinct(windows)) < F.size(windows), places))
    repeated = F.filter(
        tagged,
        lambda t, i: (t["hash"] == F.get(tagged, i - 1)["hash"]) | (t["hash"] == F.get(tagged, i + 1)["hash"]),
    )
    covered = F.aggregate(
        F.sort_array(F.transform(repeated, lambda t: t["at"])),
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda seen, start: F.struct(
            (seen["words"] + start + WINDOW - F.greatest(start, seen["end"])).alias("words"),
            (start + WINDOW).alias("end"),
        ),
    )
    found = (
        F.size("_words"),
        F.char_length(F.array_join("_words", "")),
        F.regexp_count(whole, F.lit(SYMBOLS)),
        F.size("_lines") - F.size(F.array_distinct("_lines")),
        F.coalesce(covered["words"], F.lit(0)),
    )
    counted = sorted_windows.withColumns({name: value.cast("long") for name, value in zip(COUNTS, found)})
    return counted.drop("_words", "_lines", "_windows", "_tagged")


def _per(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


def measures() -> dict[str, Column]:
    """What rules may refer to, as expressions of the columns COUNTS."""
    return {
        "n_words": F.col("n_words").cast("double"),
        "word_length": _per("word_chars", "n_words"),
        "symbol_share": _per("n_symbols", "word_chars"),
        "dup_lines_per_word": _per("n_dup_lines", "n_words"),
        "repeat_share": _per("n_repeat_words", "n_words"),
    }


@dataclass(frozen=True)
class Condition:
    measure: str
    at_least: bool
    cut: float

    def __str__(self) -> str:
        return f"{self.measure} {'>=' if self.at_least else '<'} {self.cut:.6g}"

    def on(self, value: Column) -> Column:
        return value >= self.cut if self.at_least else value < self.cut


Rule = tuple[Condition, ...]


def _holds(rule: Rule, columns: dict[str, Column]) -> Column:
    return reduce(operator.and_, (c.on(columns[c.measure]) for c in rule), F.lit(True))


def first_rule(rules: list[Rule]) -> Column:
    """Text of the first rule that a row with the columns COUNTS meets, or null: one ordered CASE expression."""
    columns, found = measures(), F.lit(None).cast("string")
    for rule in reversed(rules):
        found = F.when(_holds(rule, columns), F.lit(" and ".join(map(str, rule)))).otherwise(found)
    return found


def _count(value: Column) -> Column:
    return F.count(F.when(value, 1))


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]]) -> Condition | None:
    """The threshold that gains most information on bad ``rows``, by one count of rows per interval."""
    intervals = [
        F.struct(
            F.lit(name).alias("measure"),
            reduce(operator.add, ((F.col(name) >= cut).cast("int") for cut in cuts[name])).alias("interval"),
        )
        for name in cuts
    ]
    counted = (
        rows.select("bad", F.explode(F.array(*intervals)).alias("of"))
        .groupBy("of.measure", "of.interval")
        .agg(_count(F.col("bad")).alias("bad"), F.count("*").alias("all"))
        .collect()
    )
    best, most = None, 1e-9
    for name, own in cuts.items():
        mine = [r for r in counted if r.measure == name]
        bad, every = sum(r["bad"] for r in mine), sum(r["all"] for r in mine)
        for k, cut in enumerate(own):
            for at_least in (True, False):
                inside = [r for r in mine if (r.interval > k) == at_least]
                p, n = sum(r["bad"] for r in inside), sum(r["all"] for r in inside)
                if p and n >= LEAST_TEXTS and n < every:
                    gain = p * (math.log(p / n) - math.log(bad / every))
                    if gain > most:
                        best, most = Condition(name, at_least, cut), gain
    return best


def _pruned(rule: Rule, rows: DataFrame) -> Rule | None:
    """The shortest beginning of ``rule`` that is best on ``rows``; None if none is pure enough."""
    columns = {name: F.col(name) for name in measures()}
    begins = [rule[:k] for k in range(1, len(rule) + 1)]
    sums = rows.agg(
        *[_count(_holds(b, columns) & F.col("bad")).alias(f"p{k}") for k, b in enumerate(begins)],
        *[_count(_holds(b, columns)).alias(f"n{k}") for k, b in enumerate(begins)],
    ).first()
    # Smoothed, so that a rule met by few rows has to be better.
    purity = [(sums[f"p{k}"] + 1) / (sums[f"n{k}"] + 2) for k in range(len(begins))]
    best = max(range(len(begins)), key=lambda k: (round(purity[k], 2), -k))
    return begins[best] if purity[best] >= LEAST_PURITY else None


def learn_rules(counted: DataFrame, labels: DataFrame, most_texts: int = LABELLED_TEXTS) -> list[Rule]:
    """Rules for bad texts, from rows of (``doc_id``, COUNTS) and ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Of more labelled texts than ``most_texts`` a seeded sample is used. No
    labels, or labels of one kind only, give no rules.
    """
    labels = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(
        (F.min("quality") == 0).alias("bad")
    )
    share = most_texts / max(1, labels.count())
    chosen = labels.where(seeded_fraction(2, "doc_id") < share)
    rows = stored(
        counted.join(F.broadcast(chosen), "doc_id")
        .select("bad", seeded_fraction(3, "doc_id").alias("draw"), *[v.alias(k) for k, v in measures().items()])
        .coalesce(4),
        "labelled-statistics",
    )
    growing, aside = rows.where(F.col("draw") >= SET_ASIDE), rows.where(F.col("draw") < SET_ASIDE)
    steps = [k / CUTS for k in range(CUTS)]
    # Most texts repeat nothing: the shares' cuts come from the bad texts.
    found = growing.where("bad").agg(*[F.percentile_approx(name, steps).alias(name) for name in measures()]).first()
    cuts = {name: sorted(set(found[name])) for name in measures() if found[name]}
    columns, rules = {name: F.col(name) for name in measures()}, []
    while cuts and len(rules) < MOST_RULES:
        rule: Rule = ()
        while len(rule) < MOST_CONDITIONS and (more := _best_condition(growing.where(_holds(rule, columns)), cuts)):
            rule += (more,)
        rule = _pruned(rule, aside) if rule else None
        if not rule:
            break
        rules.append(rule)
        growing, aside = growing.where(~_holds(rule, columns)), aside.where(~_holds(rule, columns))
    return rules


def judged(counted: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``base_failed``, ``rule`` (the first one met) and ``kept`` to rows with the columns COUNTS.

    Texts of fewer than 10 words, or with more than a fifth of their words in
    repeated windows, fail before any learned rule.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return counted.withColumns({"base_failed": failed, "rule": first_rule(rules)}).withColumn(
        "kept", ~F.col("base_failed") & F.col("rule").isNull()
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every document and whether rules learned from the table's labels keep it."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = stored(with_text_statistics(documents).select("doc_id", *COUNTS), "text-statistics")
    return judged(counted, learn_rules(counted, read_table(spark, tables_dir, "labels")))
